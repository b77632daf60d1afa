WITH
-- include: loading/timed_updates
SELECT shipment_id, update_id AS applied_update_id, time AS delivered_at,
       (time::DATE - created_at::DATE)::INTEGER AS days_in_transit
FROM shipments JOIN winning_updates USING (shipment_id)
