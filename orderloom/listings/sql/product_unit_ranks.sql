SELECT *, rank() OVER (PARTITION BY department_id ORDER BY units DESC) AS department_rank
FROM (
    SELECT product_id, department_id, sum(quantity)::BIGINT AS units FROM products JOIN orderitems USING (product_id)
    GROUP BY ALL
)
