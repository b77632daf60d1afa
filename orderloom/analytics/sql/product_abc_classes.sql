WITH
-- include: reports/live_lines
, earned AS (SELECT product_id, sum(amount) AS revenue FROM live_lines GROUP BY ALL HAVING revenue > 0),
running AS (
    SELECT *, sum(revenue) OVER (ORDER BY revenue DESC, product_id) AS cumulative_revenue, sum(revenue) OVER () AS total
    FROM earned
)
SELECT * EXCLUDE (total),
       CASE WHEN cumulative_revenue - revenue < 0.80 * total THEN 'A'
            WHEN cumulative_revenue - revenue < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM running
