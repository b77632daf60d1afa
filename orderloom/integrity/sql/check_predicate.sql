SELECT DISTINCT 'reviews' AS table_name, 'check:rating' AS rule, coalesce(review_id::TEXT, 'null') AS row_key
FROM reviews WHERE rating < 1 OR rating > 5
