WITH
-- include: reports/live_lines
, daily AS (
    SELECT department_id, created_at::DATE AS day, sum(amount) AS amount
    FROM live_lines JOIN products USING (product_id)
    GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS sales_date FROM daily
)
SELECT department_id, sales_date,
       coalesce(sum(amount) FILTER (day = sales_date), 0) AS revenue,
       coalesce(sum(amount) FILTER (day BETWEEN sales_date - 6 AND sales_date), 0) AS revenue_7d,
       coalesce(sum(amount) FILTER (day BETWEEN date_trunc('month', sales_date) AND sales_date), 0) AS month_to_date
FROM daily, calendar
GROUP BY ALL
