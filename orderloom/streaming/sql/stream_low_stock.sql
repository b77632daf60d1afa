WITH
-- include: reports/positions
SELECT product_id, warehouse_id, write_id, quantity_on_hand,
       reorder_threshold::BIGINT - quantity_on_hand AS shortage_amount
FROM positions WHERE shortage_amount > 0
