WITH
-- include: learning/dated_reviews
SELECT avg(rating) FROM dated_reviews WHERE created_at < '2025-07-01'
