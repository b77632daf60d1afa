-- The last count of each stock position, as a common table expression for other statements.
positions AS (
    SELECT * FROM inventory
    WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY write_id DESC) = 1
)
