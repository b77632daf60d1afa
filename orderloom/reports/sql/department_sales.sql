WITH totals AS (
    SELECT d.department_name, count(l.quantity) AS lines, sum(l.quantity) AS units,
           sum(l.quantity * l.unit_price::DECIMAL(28, 2)) AS revenue,
           (sum(l.unit_price) * 1000000)::HUGEINT AS millionths
    FROM master_data d
    LEFT JOIN (products p JOIN orderitems l USING (product_id)) ON p.department_id = d.entry_id
    WHERE d.entity = 'prod_department'
    GROUP BY ALL
)
-- include: reports/department_figures
