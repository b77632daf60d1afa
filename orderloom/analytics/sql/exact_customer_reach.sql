WITH
-- include: reports/live_lines
SELECT department_id, sales_period, count(*) AS line_count, count(DISTINCT customer_id) AS customers
FROM (
    SELECT *, unnest([sales_month, strftime(created_at, '%Y'), 'all']) AS sales_period
    FROM live_lines JOIN products USING (product_id)
)
GROUP BY ALL
