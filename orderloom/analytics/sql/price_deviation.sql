WITH
-- include: reports/live_lines
SELECT product_id, p.unit_price AS list_price, count(*) AS line_count,
       count(*) FILTER (l.unit_price < p.unit_price) AS lines_below,
       count(*) FILTER (l.unit_price > p.unit_price) AS lines_above,
       min(l.unit_price) AS lowest_price, sum(quantity * p.unit_price::DECIMAL(28, 2) - amount) AS discount_given
FROM live_lines l JOIN products p USING (product_id)
GROUP BY 1, 2
