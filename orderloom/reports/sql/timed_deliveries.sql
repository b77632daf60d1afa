-- The shipments of delivered orders with their days, as a common table expression for other statements.
timed_deliveries AS (
    SELECT order_id, site.warehouse_name, place.city, (delivered_at::DATE - created_at::DATE)::INTEGER AS days
    FROM shipments
    JOIN master_data site ON site.entity = 'warehouses' AND site.entry_id = shipments.warehouse_id
    JOIN master_data place ON place.entity = 'locations' AND place.postal_code = site.postal_code
    WHERE order_id IN (SELECT order_id FROM customer_orders WHERE current_status = 'Delivered')
)
