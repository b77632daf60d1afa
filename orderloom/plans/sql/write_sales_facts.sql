SELECT orderitem_id, order_id, l.product_id, quantity, quantity * l.unit_price::DECIMAL(28, 2) AS line_amount,
       strftime(created_at, '%Y-%m') AS sales_month, current_status, o.customer_id, employee_id,
       c.first_name || ' ' || c.last_name AS customer_name, department.department_name,
       seller.postal_code AS seller_postal_code, team.team_name
FROM orderitems l
JOIN customer_orders o USING (order_id)
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN (FROM master_data WHERE entity = 'prod_department') department ON department.entry_id = p.department_id
LEFT JOIN (FROM master_data WHERE entity = 'employees') seller ON seller.entry_id = employee_id
LEFT JOIN (FROM master_data WHERE entity = 'teams') team ON team.entry_id = seller.team_id
