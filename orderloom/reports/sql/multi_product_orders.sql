SELECT customer_id, order_id, product_count
FROM (SELECT order_id, count(*) AS lines, count(DISTINCT product_id) AS product_count FROM orderitems GROUP BY ALL)
JOIN customer_orders USING (order_id)
WHERE lines >= 2 AND customer_id IN (SELECT customer_id FROM customers)
