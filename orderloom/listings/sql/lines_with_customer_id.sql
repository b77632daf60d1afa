SELECT l.*, customer_id FROM orderitems l JOIN customer_orders USING (order_id)
