SELECT product_name, warehouse_name, quantity_on_hand,
    CAST(reorder_threshold AS BIGINT) - quantity_on_hand AS shortage_amount
FROM orderloom_positions
JOIN orderloom_warehouses ON entry_id = warehouse_id
JOIN orderloom_products USING (product_id)
WHERE quantity_on_hand < reorder_threshold
ORDER BY shortage_amount DESC, product_id, warehouse_id
