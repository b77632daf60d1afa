SELECT order_id, strftime(created_at, '%Y-%m') AS sales_month FROM customer_orders
