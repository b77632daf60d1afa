WITH
-- include: reports/positions
SELECT product_id, warehouse_id, quantity_on_hand, reorder_threshold
FROM positions WHERE quantity_on_hand < reorder_threshold
