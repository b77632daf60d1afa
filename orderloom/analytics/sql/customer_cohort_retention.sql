WITH
-- include: reports/live_lines
, cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_id, min(sales_month) AS cohort_month, min(created_at) AS first_at
          FROM live_lines GROUP BY ALL)
)
SELECT cohort_month, date_diff('month', first_at, created_at)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, sum(amount) AS revenue
FROM live_lines JOIN cohorts USING (customer_id)
GROUP BY ALL
