WITH
-- include: reports/live_lines
SELECT seller.postal_code, department.department_name, sum(amount) AS regional_revenue
FROM live_lines
JOIN products USING (product_id)
JOIN master_data department ON department.entity = 'prod_department' AND department.entry_id = department_id
JOIN master_data seller ON seller.entity = 'employees' AND seller.entry_id = employee_id
WHERE seller.postal_code IN (SELECT postal_code FROM master_data WHERE entity = 'locations')
GROUP BY ALL ORDER BY 3 DESC
