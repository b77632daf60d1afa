WITH
-- include: learning/dated_reviews
SELECT customer_id, product_id, rating < 3 AS is_negative
FROM dated_reviews WHERE created_at >= '2025-07-01' AND trim(review_comment, ' ') <> ''
