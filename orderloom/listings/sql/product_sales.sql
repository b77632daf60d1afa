SELECT product_id, product_name, sum(quantity)::BIGINT AS units, sum(quantity * l.unit_price::DECIMAL(28, 2)) AS revenue
FROM products LEFT JOIN orderitems l USING (product_id)
GROUP BY ALL
