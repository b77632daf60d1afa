SELECT product_id, warehouse_id, quantity_on_hand, reorder_threshold, write_id
FROM inventory
WHERE COLUMNS(* EXCLUDE (updated_at)) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY write_id DESC) = 1
