WITH
-- include: loading/timed_inventory
, gaps AS (
    SELECT entity AS table_name, CASE entity
        WHEN 'locations' THEN [postal_code IS NULL, city IS NULL, state IS NULL]
        WHEN 'warehouses' THEN [warehouse_name IS NULL, address IS NULL, postal_code IS NULL]
        WHEN 'teams' THEN [team_name IS NULL, team_type IS NULL, postal_code IS NULL, warehouse_id IS NULL]
        WHEN 'employees' THEN [first_name IS NULL, last_name IS NULL, telephone IS NULL, email IS NULL,
                               address IS NULL, postal_code IS NULL, team_id IS NULL]
        WHEN 'prod_department' THEN [department_name IS NULL]
        ELSE [status_name IS NULL] END AS nulls
    FROM master_data
    WHERE entity IN ('locations', 'warehouses', 'teams', 'employees', 'prod_department',
                     'order_status', 'payment_status', 'shipment_status', 'return_status')
    UNION ALL SELECT 'customers', [address IS NULL, postal_code IS NULL] FROM customers
    UNION ALL SELECT 'products', [false] FROM products
    UNION ALL SELECT 'customer_orders', [updated_at IS NULL] FROM customer_orders
    UNION ALL SELECT 'orderitems', [false] FROM orderitems
    UNION ALL SELECT 'shipments', [updated_at IS NULL, delivered_at IS NULL] FROM shipments
    UNION ALL SELECT 'order_returns', [updated_at IS NULL, refund_amount IS NULL] FROM order_returns
    UNION ALL SELECT 'inventory', [product_id IS NULL, warehouse_id IS NULL, quantity_on_hand IS NULL,
                                   reorder_threshold IS NULL, time IS NULL] FROM timed_inventory
    UNION ALL SELECT 'payments', [order_id IS NULL, payment_method IS NULL, created_at IS NULL, updated_at IS NULL,
                                  amount IS NULL, current_status IS NULL] FROM (SELECT DISTINCT * FROM payments)
    UNION ALL SELECT 'reviews', [review_id IS NULL, customer_id IS NULL, product_id IS NULL, rating IS NULL,
                                 review_comment IS NULL, created_at IS NULL, updated_at IS NULL]
              FROM (SELECT DISTINCT * FROM reviews)
    UNION ALL SELECT 'returnitems', [return_id IS NULL, orderitem_id IS NULL, quantity IS NULL, reason IS NULL]
              FROM (SELECT DISTINCT * FROM returnitems)
),
-- include: loading/table_names
SELECT table_name, count(nulls) AS row_count, coalesce(sum(list_sum(nulls::INTEGER[])), 0)::BIGINT AS null_cells
FROM table_names LEFT JOIN gaps USING (table_name)
GROUP BY ALL
