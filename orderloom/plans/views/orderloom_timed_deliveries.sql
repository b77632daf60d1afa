SELECT order_id, warehouse_name, city, days
FROM orderloom_shipment_days
LEFT SEMI JOIN (SELECT order_id FROM orderloom_customer_orders WHERE current_status = 'Delivered') USING (order_id)
JOIN orderloom_warehouses ON entry_id = warehouse_id
JOIN orderloom_locations USING (postal_code)
