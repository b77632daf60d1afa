WITH
-- include: reports/live_lines
SELECT *, rank() OVER (PARTITION BY sales_month, department_id ORDER BY units DESC) AS units_rank
FROM (
    SELECT sales_month, department_id, product_id, sum(quantity)::BIGINT AS units, sum(amount) AS revenue
    FROM live_lines JOIN products USING (product_id) GROUP BY ALL
)
QUALIFY units_rank <= 10
