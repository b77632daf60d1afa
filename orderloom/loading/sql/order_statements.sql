-- The inserts of the new orders with their outcomes, as common table expressions that follow the accepted rows. A row
-- that a load would reject is invalid, unless it is a line that merely repeats a product.
new_orders AS (
    SELECT order_id FROM customer_orders WHERE created_at >= '2025-07-01'
), offered(order_id, table_name, is_valid, unique_value) AS (
    SELECT order_id, 'customer_orders', order_id IN (SELECT order_id FROM ok_orders), order_id FROM customer_orders
    UNION ALL
    SELECT order_id, 'orderitems',
           order_id IN (SELECT order_id FROM ok_orders) AND product_id IN (SELECT product_id FROM ok_products),
           product_id
    FROM orderitems
    UNION ALL
    SELECT DISTINCT order_id, 'payments', payment_id IN (SELECT payment_id FROM ok_payments), payment_id FROM payments
    UNION ALL
    SELECT order_id, 'shipments', shipment_id IN (SELECT shipment_id FROM ok_shipments), shipment_id FROM shipments
), order_statements AS (
    SELECT order_id, table_name, count(*) AS row_count,
           CASE WHEN NOT bool_and(is_valid) THEN 'invalid' WHEN count(DISTINCT unique_value) < count(*) THEN 'duplicate'
                ELSE 'stored' END AS outcome
    FROM offered JOIN new_orders USING (order_id) GROUP BY order_id, table_name
)
