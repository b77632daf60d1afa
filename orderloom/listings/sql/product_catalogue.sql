SELECT product_id, product_name, department_id, unit_price FROM products
