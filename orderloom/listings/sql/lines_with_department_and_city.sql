SELECT orderitem_id, order_id, department.department_name, place.postal_code, place.city
FROM orderitems
JOIN customer_orders USING (order_id)
JOIN products USING (product_id)
JOIN master_data department ON department.entity = 'prod_department' AND department.entry_id = department_id
JOIN master_data seller ON seller.entity = 'employees' AND seller.entry_id = employee_id
JOIN master_data place ON place.entity = 'locations' AND place.postal_code = seller.postal_code
