WITH moments AS (
    SELECT customer_id, created_at, count(*) AS orders,
           created_at > lag(created_at) OVER (PARTITION BY customer_id ORDER BY created_at) + INTERVAL 30 MINUTES
               AS opens
    FROM customer_orders WHERE current_status <> 'Cancelled'
    GROUP BY customer_id, created_at
)
SELECT customer_id, min(created_at) AS first_order_at, max(created_at) AS last_order_at,
       sum(orders)::BIGINT AS order_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY created_at) AS session FROM moments)
GROUP BY customer_id, session
