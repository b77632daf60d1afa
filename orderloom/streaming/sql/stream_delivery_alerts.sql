WITH
-- include: loading/timed_updates
SELECT update_id, shipment_id, order_id, warehouse_id, (time::DATE - created_at::DATE)::INTEGER AS days_in_transit,
       if(days_in_transit < 2, 'fast', 'slow') AS alert
FROM timed_updates JOIN shipments USING (shipment_id)
WHERE days_in_transit NOT BETWEEN 2 AND 4
