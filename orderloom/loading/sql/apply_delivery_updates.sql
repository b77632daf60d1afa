WITH
-- include: loading/timed_updates
SELECT shipment_id, if(update_id IS NULL, delivered_at, time) AS delivered_at, update_id AS applied_update_id
FROM shipments LEFT JOIN winning_updates USING (shipment_id)
