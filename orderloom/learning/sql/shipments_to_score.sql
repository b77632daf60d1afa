SELECT shipment_id, (delivered_at::DATE - created_at::DATE)::INTEGER AS actual_days
FROM shipments WHERE delivered_at IS NOT NULL AND created_at >= '2025-07-01'
