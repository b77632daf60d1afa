SELECT employee_id, count(*) AS order_count, rank() OVER (ORDER BY count(*) DESC) AS order_rank
FROM customer_orders GROUP BY employee_id
