SELECT shipment_id, (delivered_at::DATE - created_at::DATE)::INTEGER AS days_to_deliver
FROM (SELECT shipment_id FROM shipments UNION SELECT shipment_id FROM shipment_updates WHERE shipment_id IS NOT NULL)
LEFT JOIN shipments USING (shipment_id)
