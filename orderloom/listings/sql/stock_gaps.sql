WITH
-- include: reports/positions
SELECT product_id, warehouse_id, quantity_on_hand AS stock, reorder_threshold::BIGINT - quantity_on_hand AS gap
FROM positions
