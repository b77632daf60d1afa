WITH
-- include: reports/live_lines
SELECT order_id, product_id FROM live_lines
