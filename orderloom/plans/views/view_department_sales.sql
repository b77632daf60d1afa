WITH by_product AS (
    SELECT product_id, count(*) AS lines, sum(quantity) AS units, sum(quantity * unit_price) AS revenue,
        sum(unit_price) AS prices
    FROM orderloom_orderitems
    GROUP BY product_id
), by_department AS (
    SELECT department_id, sum(lines) AS lines, sum(units) AS units, sum(revenue) AS revenue, sum(prices) AS prices
    FROM by_product JOIN orderloom_products USING (product_id)
    GROUP BY department_id
)
SELECT department_name, coalesce(sum(lines), 0) AS total_items_sold, coalesce(sum(units), 0) AS total_quantity,
    coalesce(sum(revenue), 0) AS total_revenue,
    coalesce(CAST(round(sum(prices) / sum(lines), 2) AS DECIMAL(18, 2)), 0) AS avg_item_price
FROM orderloom_prod_department LEFT JOIN by_department ON entry_id = department_id
GROUP BY department_name
