-- The figures of the four views, the three routines and the reviews.
FROM (
    -- include: plans/read_named_views
)
UNION ALL SELECT 'transit_outliers', count(*), coalesce(sum(days_in_transit), 0)::BIGINT FROM (
    -- include: reports/transit_outliers
)
UNION ALL SELECT 'delivery_outliers', count(*), coalesce(sum(delivery_time), 0)::BIGINT FROM (
    -- include: reports/delivery_outliers
)
UNION ALL SELECT 'days_to_deliver', count(*), coalesce(sum(delivered_at::DATE - created_at::DATE), 0)::BIGINT
FROM shipments
UNION ALL SELECT 'reviews', count(*), coalesce(sum(rating), 0)::BIGINT FROM reviews
