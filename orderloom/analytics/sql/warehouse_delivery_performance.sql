SELECT warehouse_id, strftime(created_at, '%Y-%m') AS ship_month, count(*) AS shipment_count,
       count(*) - count(days) AS untimed_count, count(*) FILTER (days < 2) AS fast_count,
       count(*) FILTER (days BETWEEN 2 AND 4) AS on_time_count, count(*) FILTER (days > 4) AS slow_count,
       list(days ORDER BY days NULLS LAST)[(50 * count(days) + 99) // 100] AS median_days,
       list(days ORDER BY days NULLS LAST)[(95 * count(days) + 99) // 100] AS p95_days
FROM (SELECT *, (delivered_at::DATE - created_at::DATE)::INTEGER AS days FROM shipments)
GROUP BY 1, 2
