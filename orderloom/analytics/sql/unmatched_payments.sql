SELECT DISTINCT * FROM payments ANTI JOIN customer_orders USING (order_id)
