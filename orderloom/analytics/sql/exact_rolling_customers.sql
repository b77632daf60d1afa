WITH live AS (SELECT customer_id, created_at::DATE AS day FROM customer_orders WHERE current_status <> 'Cancelled')
SELECT sales_date, count(customer_id) AS order_count, count(DISTINCT customer_id) AS customers
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS sales_date FROM live)
LEFT JOIN live ON day BETWEEN sales_date - 29 AND sales_date
GROUP BY ALL
