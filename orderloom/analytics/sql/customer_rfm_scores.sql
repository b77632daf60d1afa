WITH
-- include: reports/live_lines
, profiles AS (
    SELECT customer_id, ((SELECT max(created_at) FROM live_lines)::DATE - max(created_at)::DATE)::INTEGER
           AS recency_days,
           count(DISTINCT order_id) AS order_count, sum(amount) AS total_spending
    FROM live_lines GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_spending) - 1) // count(*) OVER ())::INTEGER AS spending_score
FROM profiles
