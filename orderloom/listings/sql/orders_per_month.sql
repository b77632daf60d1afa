SELECT strftime(created_at, '%Y-%m') AS sales_month, count(*) AS order_count FROM customer_orders GROUP BY ALL
