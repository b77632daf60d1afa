SELECT shipment_id, order_id, current_status, (delivered_at::DATE - created_at::DATE)::INTEGER AS days_in_transit
FROM shipments
