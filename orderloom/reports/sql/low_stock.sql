WITH
-- include: reports/positions
SELECT product_name, warehouse_name, quantity_on_hand, reorder_threshold::BIGINT - quantity_on_hand AS shortage_amount
FROM positions
JOIN products USING (product_id)
JOIN master_data site ON site.entity = 'warehouses' AND site.entry_id = positions.warehouse_id
WHERE shortage_amount > 0
ORDER BY 4 DESC
