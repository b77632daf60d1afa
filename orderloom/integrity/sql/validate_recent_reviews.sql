WITH writes AS (
    SELECT *, count(review_id) OVER (PARTITION BY review_id) AS same_id,
           count(*) FILTER (customer_id IS NOT NULL AND product_id IS NOT NULL)
               OVER (PARTITION BY customer_id, product_id) AS same_pair
    FROM (SELECT DISTINCT * FROM reviews)
), counts AS (
    SELECT count(*) FILTER (review_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR rating IS NULL
                            OR created_at IS NULL OR updated_at IS NULL) AS not_null,
           count(*) FILTER (rating NOT BETWEEN 1 AND 5) AS "check",
           count(*) FILTER (strlen(review_comment) > 65535) AS length,
           count(*) FILTER (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
                            OR product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products))
                                AS foreign_key,
           count(*) FILTER (same_id > 1) AS primary_key,
           count(*) FILTER (same_pair > 1) AS "unique"
    FROM writes WHERE updated_at IS NULL OR updated_at >= '2025-07-01'
)
SELECT rule, violating_rows, max(violating_rows) OVER () = 0 AS batch_accepted
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME rule VALUE violating_rows)
