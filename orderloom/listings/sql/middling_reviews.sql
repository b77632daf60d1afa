WITH
-- include: reports/current_reviews
SELECT review_id, customer_id, product_id, rating FROM current_reviews WHERE rating IN (2, 3, 4)
