WITH
-- include: integrity/model_rows
,
-- include: loading/timed_inventory
, limits(table_names, names, max_chars) AS (VALUES
    (['locations', 'customers', 'warehouses', 'teams', 'employees'], ['postal_code'], 5),
    (['locations'], ['city'], 50),
    (['customers', 'employees'], ['first_name', 'last_name'], 100),
    (['customers', 'employees'], ['telephone'], 50),
    (['customers', 'employees'], ['email'], 75),
    (['customers', 'warehouses', 'employees'], ['address'], 200),
    (['warehouses'], ['warehouse_name'], 100),
    (['teams'], ['team_name'], 50),
    (['prod_department'], ['department_name'], 50),
    (['products'], ['product_name'], 100),
    (['order_status', 'payment_status', 'shipment_status', 'return_status'], ['status_name'], 50),
    (['customer_orders', 'payments', 'shipments'], ['current_status'], 50),
    (['payments'], ['payment_method'], 50),
    (['order_returns'], ['return_status'], 50),
    (['returnitems'], ['reason'], 200)
)
SELECT table_name, 'length:' || name AS rule, row_key
FROM model_rows
JOIN (FROM limits, unnest(table_names) AS t(table_name), unnest(names) AS n(name)) USING (table_name)
WHERE length(cells ->> name) > max_chars
UNION SELECT table_name, 'length:review_comment', row_key FROM model_rows
      WHERE table_name = 'reviews' AND strlen(cells ->> 'review_comment') > 65535
UNION SELECT 'inventory', 'type:updated_at',
       coalesce(product_id::TEXT, 'null') || '/' || coalesce(warehouse_id::TEXT, 'null')
      FROM timed_inventory WHERE updated_at IS NOT NULL AND time IS NULL
