WITH RECURSIVE closed AS (
    SELECT order_id FROM customer_orders
    WHERE created_at < '2025-01-01' AND current_status IN ('Delivered', 'Cancelled')
    EXCEPT SELECT order_id FROM payments WHERE current_status = 'Unpaid'
    EXCEPT SELECT order_id FROM order_returns WHERE return_status NOT IN ('Refunded', 'Rejected')
), ties AS (
    SELECT unnest([r.order_id, l.order_id]) AS here, unnest([l.order_id, r.order_id]) AS there
    FROM returnitems JOIN order_returns r USING (return_id) JOIN orderitems l USING (orderitem_id)
), staying(here) AS (
    SELECT here FROM ties WHERE here NOT IN (FROM closed) UNION SELECT there FROM staying JOIN ties USING (here)
), moving AS (
    FROM closed EXCEPT FROM staying
)
SELECT 'customer_orders' AS table_name, order_id AS row_id FROM moving
UNION SELECT 'orderitems', orderitem_id FROM orderitems JOIN moving USING (order_id)
UNION SELECT 'payments', payment_id FROM payments JOIN moving USING (order_id)
UNION SELECT 'shipments', shipment_id FROM shipments JOIN moving USING (order_id)
UNION SELECT 'order_returns', return_id FROM order_returns JOIN moving USING (order_id)
UNION SELECT 'returnitems', write_id FROM returnitems JOIN order_returns USING (return_id) JOIN moving USING (order_id)
UNION SELECT 'returnitems', write_id FROM returnitems JOIN orderitems USING (orderitem_id) JOIN moving USING (order_id)
