WITH
-- include: reports/live_lines
, arrivals AS (
    SELECT order_id, max(strftime(created_at, '%Y-%m')) OVER (ORDER BY order_id) AS newest_month FROM customer_orders
)
SELECT sales_month, count(DISTINCT order_id) AS total_orders, sum(amount) AS monthly_revenue,
       count(DISTINCT customer_id) AS unique_customers_served,
       count(DISTINCT order_id) FILTER (newest_month > sales_month) AS late_orders
FROM live_lines JOIN arrivals USING (order_id)
GROUP BY sales_month
