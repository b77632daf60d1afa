SELECT avg(delivered_at::DATE - created_at::DATE) FROM shipments WHERE greatest(created_at, delivered_at) < '2025-07-01'
