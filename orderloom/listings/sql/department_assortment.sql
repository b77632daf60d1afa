SELECT entry_id AS department_id, department_name, product_id, orderitem_id, quantity
FROM master_data LEFT JOIN products ON products.department_id = entry_id LEFT JOIN orderitems USING (product_id)
WHERE entity = 'prod_department'
