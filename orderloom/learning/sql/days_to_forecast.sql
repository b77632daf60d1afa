WITH
-- include: reports/live_lines
SELECT department_id, DATE '2025-10-01' + n::INTEGER AS forecast_date,
       sum(if(created_at::DATE = forecast_date, quantity, 0))::BIGINT AS actual_units
FROM live_lines JOIN products USING (product_id), range(28) AS days(n)
GROUP BY 1, 2
HAVING min(created_at) < '2025-10-01'
