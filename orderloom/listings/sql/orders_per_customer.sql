SELECT customer_id, first_name || ' ' || last_name AS customer_name, count(*) AS order_count
FROM customers JOIN customer_orders USING (customer_id)
GROUP BY ALL
