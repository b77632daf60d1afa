WITH
-- include: reports/live_lines
SELECT sales_month, sum(amount) AS order_value FROM live_lines GROUP BY sales_month, order_id ORDER BY order_value
