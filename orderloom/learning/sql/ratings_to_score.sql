WITH
-- include: learning/dated_reviews
SELECT customer_id, product_id, rating FROM dated_reviews WHERE created_at >= '2025-07-01'
