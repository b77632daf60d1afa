SELECT entry_id AS department_id, department_name, count(product_id) AS product_count
FROM master_data LEFT JOIN products ON products.department_id = entry_id
WHERE entity = 'prod_department'
GROUP BY 1, 2
