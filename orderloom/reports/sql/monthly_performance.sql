WITH
-- include: reports/live_lines
, months AS (
    SELECT sales_month, count(DISTINCT order_id) AS n, sum(amount) AS monthly_revenue,
           count(DISTINCT customer_id) AS unique_customers_served, (sum(amount) * 1000000)::HUGEINT AS millionths
    FROM live_lines GROUP BY ALL
)
SELECT sales_month, n AS total_orders, monthly_revenue, unique_customers_served,
       (sign(millionths) * ((2 * abs(millionths) + n) // (2 * n)))::DECIMAL(31, 0) * 0.000001 AS avg_order_value
FROM months
ORDER BY 1 DESC
