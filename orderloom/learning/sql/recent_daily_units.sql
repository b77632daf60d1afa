WITH
-- include: reports/live_lines
SELECT department_id, sum(quantity) / 28 AS units
FROM live_lines JOIN products USING (product_id)
WHERE DATE '2025-10-01' - created_at::DATE BETWEEN 1 AND 28
GROUP BY ALL
