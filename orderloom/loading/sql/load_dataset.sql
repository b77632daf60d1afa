WITH
-- include: loading/accepted_rows
, counts(table_name, offered, accepted) AS (
    SELECT entity, count(*), count(*) FILTER (entry_id IN (SELECT entry_id FROM ok_master_data))
    FROM master_data
    WHERE entity IN ('locations', 'warehouses', 'teams', 'employees', 'prod_department') OR entity LIKE '%_status'
    GROUP BY entity
    UNION ALL SELECT 'customers', count(*), (SELECT count(*) FROM ok_customers) FROM customers
    UNION ALL SELECT 'products', count(*), (SELECT count(*) FROM ok_products) FROM products
    UNION ALL SELECT 'customer_orders', count(*), (SELECT count(*) FROM ok_orders) FROM customer_orders
    UNION ALL SELECT 'orderitems', count(*), (SELECT count(*) FROM ok_orderitems) FROM orderitems
    UNION ALL SELECT 'inventory', count(DISTINCT write_id), (SELECT count(*) FROM ok_inventory) FROM inventory
    UNION ALL SELECT 'payments', count(DISTINCT payment_id), (SELECT count(*) FROM ok_payments) FROM payments
    UNION ALL SELECT 'shipments', count(*), (SELECT count(*) FROM ok_shipments) FROM shipments
    UNION ALL SELECT 'reviews', count(DISTINCT write_id), (SELECT count(*) FROM ok_reviews) FROM reviews
    UNION ALL SELECT 'order_returns', count(*), (SELECT count(*) FROM ok_returns) FROM order_returns
    UNION ALL SELECT 'returnitems', count(DISTINCT write_id), (SELECT count(*) FROM ok_returnitems) FROM returnitems
),
-- include: loading/table_names
SELECT table_name, coalesce(offered, 0) AS rows_offered, coalesce(accepted, 0) AS rows_accepted,
       rows_offered - rows_accepted AS rows_rejected
FROM table_names LEFT JOIN counts USING (table_name)
