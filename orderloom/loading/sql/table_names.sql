-- The names of the model tables, as a common table expression for other statements.
table_names AS (
    SELECT unnest(['locations', 'customers', 'warehouses', 'teams', 'employees', 'prod_department', 'products',
                   'order_status', 'customer_orders', 'orderitems', 'inventory', 'payment_status', 'payments',
                   'shipment_status', 'shipments', 'reviews', 'return_status', 'order_returns', 'returnitems'])
                       AS table_name
)
