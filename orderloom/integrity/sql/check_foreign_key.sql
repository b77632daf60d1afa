WITH
-- include: integrity/model_rows
, foreign_keys(table_name, name, parent) AS (VALUES
    ('customers', 'postal_code', 'locations'),
    ('warehouses', 'postal_code', 'locations'),
    ('teams', 'postal_code', 'locations'), ('teams', 'warehouse_id', 'warehouses'),
    ('employees', 'postal_code', 'locations'), ('employees', 'team_id', 'teams'),
    ('products', 'department_id', 'prod_department'),
    ('customer_orders', 'customer_id', 'customers'), ('customer_orders', 'current_status', 'order_status'),
    ('customer_orders', 'employee_id', 'employees'),
    ('orderitems', 'order_id', 'customer_orders'), ('orderitems', 'product_id', 'products'),
    ('inventory', 'product_id', 'products'), ('inventory', 'warehouse_id', 'warehouses'),
    ('payments', 'order_id', 'customer_orders'), ('payments', 'current_status', 'payment_status'),
    ('shipments', 'order_id', 'customer_orders'), ('shipments', 'warehouse_id', 'warehouses'),
    ('shipments', 'current_status', 'shipment_status'),
    ('reviews', 'customer_id', 'customers'), ('reviews', 'product_id', 'products'),
    ('order_returns', 'order_id', 'customer_orders'), ('order_returns', 'warehouse_id', 'warehouses'),
    ('order_returns', 'return_status', 'return_status'),
    ('returnitems', 'return_id', 'order_returns'), ('returnitems', 'orderitem_id', 'orderitems')
), wanted AS (
    SELECT table_name, row_key, name, parent, cells ->> name AS value
    FROM model_rows JOIN foreign_keys USING (table_name)
)
SELECT DISTINCT table_name, 'foreign_key:' || name AS rule, row_key
FROM wanted
WHERE value IS NOT NULL
    AND NOT EXISTS (FROM model_rows p WHERE p.table_name = parent AND p.row_key = value AND p.key_is_complete)
