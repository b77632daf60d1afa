SELECT l.*, customer_id, first_name || ' ' || last_name AS customer_name
FROM orderitems l JOIN customer_orders USING (order_id) JOIN customers USING (customer_id)
