WITH
-- include: reports/live_lines
, placed AS (
    SELECT coalesce(place.state, 'unknown') AS s, coalesce(department.department_name, 'unknown') AS d,
           sales_month AS m,
           amount, order_id, l.customer_id
    FROM live_lines l
    LEFT JOIN customers c ON c.customer_id = l.customer_id
    LEFT JOIN (
        FROM master_data WHERE entity = 'locations' QUALIFY entry_id = min(entry_id) OVER (PARTITION BY postal_code)
    ) place ON place.postal_code = c.postal_code
    LEFT JOIN products p ON p.product_id = l.product_id
    LEFT JOIN (FROM master_data WHERE entity = 'prod_department') department ON department.entry_id = p.department_id
)
SELECT (3 - grouping(s) - grouping(d) - grouping(m))::INTEGER AS depth, coalesce(s, 'all') AS state,
       coalesce(d, 'all') AS department_name, coalesce(m, 'all') AS sales_month, sum(amount) AS revenue,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM placed GROUP BY ROLLUP (s, d, m) HAVING count(*) > 0
