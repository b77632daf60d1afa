SELECT product_id, warehouse_id, max_by(quantity_on_hand, write_id) AS quantity_on_hand,
    max_by(reorder_threshold, write_id) AS reorder_threshold
FROM orderloom_inventory
GROUP BY product_id, warehouse_id
