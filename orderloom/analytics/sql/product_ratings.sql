WITH
-- include: reports/current_reviews
, judged AS (
    SELECT product_id, rating, EXISTS (
        FROM customer_orders o JOIN orderitems l USING (order_id)
        WHERE o.current_status = 'Delivered' AND o.customer_id = r.customer_id AND l.product_id = r.product_id
            AND o.created_at <= r.created_at
    ) AS verified
    FROM current_reviews r
)
SELECT product_id, count(rating) AS review_count, count(*) FILTER (rating <= 2) AS low_count,
       avg(rating) AS mean_rating,
       count(*) FILTER (verified) AS verified_count, avg(rating) FILTER (verified) AS verified_mean_rating
FROM products LEFT JOIN judged USING (product_id)
GROUP BY ALL
