WITH
-- include: reports/live_lines
SELECT customer_id, first_name || ' ' || last_name AS customer_name, total_spending, order_count
FROM (SELECT customer_id, sum(amount) AS total_spending, count(DISTINCT order_id) AS order_count
      FROM live_lines GROUP BY ALL)
JOIN customers USING (customer_id)
WHERE order_count >= 2
ORDER BY 3 DESC
