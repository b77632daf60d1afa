WITH clusters AS (
    -- include: analytics/customer_identity_clusters
), standing AS (
    SELECT DISTINCT * FROM reviews WHERE product_id IS NOT NULL
    QUALIFY write_id = max(write_id) OVER (PARTITION BY customer_id, product_id)
), rated AS (
    SELECT cluster_id, rating, write_id = max(write_id) OVER (PARTITION BY cluster_id, product_id) AS stays
    FROM standing JOIN clusters USING (customer_id)
), ordered AS (
    FROM customer_orders JOIN clusters USING (customer_id)
)
SELECT customer_id, cluster_size - 1 AS records_removed,
       (SELECT count(*) FROM ordered o WHERE o.cluster_id = c.cluster_id) AS order_count,
       (SELECT count(*) FROM ordered o WHERE o.cluster_id = c.cluster_id AND o.customer_id <> o.cluster_id)
           AS orders_moved,
       (SELECT count(*) FROM rated r WHERE r.cluster_id = c.cluster_id AND stays) AS review_count,
       (SELECT count(*) FROM rated r WHERE r.cluster_id = c.cluster_id AND NOT stays) AS reviews_dropped,
       (SELECT coalesce(sum(rating), 0)::BIGINT FROM rated r WHERE r.cluster_id = c.cluster_id AND stays)
           AS rating_total
FROM clusters c WHERE customer_id = cluster_id
