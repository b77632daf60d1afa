SELECT shipment_id, order_id, warehouse_id, datediff(CAST(delivered_at AS DATE), CAST(created_at AS DATE)) AS days
FROM orderloom_shipments
