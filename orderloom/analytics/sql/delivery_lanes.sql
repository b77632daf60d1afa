SELECT s.warehouse_id, coalesce(place.state, 'unknown') AS state, count(*) AS shipment_count,
       avg(days) AS mean_days, avg((days > 4)::INTEGER) AS slow_share
FROM (SELECT *, if(delivered_at >= created_at, delivered_at::DATE - created_at::DATE, NULL) AS days FROM shipments) s
LEFT JOIN customer_orders USING (order_id)
LEFT JOIN customers c USING (customer_id)
LEFT JOIN (
    FROM master_data WHERE entity = 'locations' QUALIFY entry_id = min(entry_id) OVER (PARTITION BY postal_code)
) place ON place.postal_code = c.postal_code
GROUP BY 1, 2
