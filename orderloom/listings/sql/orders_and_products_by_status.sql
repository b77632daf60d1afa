SELECT current_status, count(DISTINCT order_id) AS order_count, count(DISTINCT product_id) AS product_count
FROM orderitems JOIN customer_orders USING (order_id)
GROUP BY ALL
