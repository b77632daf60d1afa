WITH
-- include: reports/credited_lines
SELECT team_name, count(DISTINCT order_id) AS total_orders, sum(amount) AS total_revenue
FROM credited_lines WHERE team_type = 'Sales'
GROUP BY ALL ORDER BY 3 DESC
