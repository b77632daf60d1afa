SELECT customer_id, product_id, first_value(review_id) OVER history AS review_id,
       first_value(created_at) OVER history AS created_at, rating, review_comment, updated_at
FROM (FROM reviews WHERE COLUMNS(* EXCLUDE (review_comment)) IS NOT NULL)
WHERE rating BETWEEN 1 AND 5
WINDOW history AS (PARTITION BY customer_id, product_id ORDER BY write_id)
QUALIFY row_number() OVER (PARTITION BY customer_id, product_id ORDER BY write_id DESC) = 1
