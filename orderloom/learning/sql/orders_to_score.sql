SELECT order_id, order_id IN (SELECT order_id FROM order_returns) AS was_returned
FROM customer_orders SEMI JOIN orderitems USING (order_id)
WHERE current_status = 'Delivered' AND created_at >= '2025-07-01'
