-- Each customer's last valid, dated review of a product, as a common table expression for other statements.
dated_reviews AS (
    FROM reviews
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND created_at IS NOT NULL AND rating BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY customer_id, product_id ORDER BY write_id DESC) = 1
)
