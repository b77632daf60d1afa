WITH
-- include: reports/live_lines
SELECT DISTINCT created_at < '2025-07-01' AS is_training, customer_id, product_id
FROM live_lines SEMI JOIN products USING (product_id)
