WITH
-- include: integrity/model_rows
, required(table_name, names) AS (VALUES
    ('locations', ['postal_code', 'city', 'state']),
    ('customers', ['customer_id', 'first_name', 'last_name', 'telephone', 'email']),
    ('warehouses', ['entry_id', 'warehouse_name']),
    ('teams', ['entry_id', 'team_name', 'team_type', 'postal_code']),
    ('employees', ['entry_id', 'first_name', 'last_name', 'telephone', 'email', 'team_id']),
    ('prod_department', ['entry_id', 'department_name']),
    ('products', ['product_id', 'product_name', 'department_id', 'unit_price']),
    ('order_status', ['status_name']),
    ('customer_orders', ['order_id', 'customer_id', 'created_at', 'current_status', 'employee_id']),
    ('orderitems', ['orderitem_id', 'order_id', 'product_id', 'quantity', 'unit_price']),
    ('inventory', ['product_id', 'warehouse_id', 'quantity_on_hand', 'reorder_threshold']),
    ('payment_status', ['status_name']),
    ('payments', ['payment_id', 'order_id', 'payment_method', 'created_at', 'amount', 'current_status']),
    ('shipment_status', ['status_name']),
    ('shipments', ['shipment_id', 'order_id', 'warehouse_id', 'current_status', 'created_at']),
    ('reviews', ['review_id', 'customer_id', 'product_id', 'rating', 'created_at', 'updated_at']),
    ('return_status', ['status_name']),
    ('order_returns', ['return_id', 'order_id', 'warehouse_id', 'created_at', 'return_status']),
    ('returnitems', ['return_id', 'orderitem_id', 'quantity'])
)
SELECT DISTINCT table_name, 'not_null:' || name AS rule, row_key
FROM model_rows JOIN (SELECT table_name, unnest(names) AS name FROM required) USING (table_name)
WHERE (cells ->> name) IS NULL
