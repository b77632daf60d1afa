SELECT order_id, sum(quantity * unit_price::DECIMAL(28, 2)) AS order_value
FROM orderitems GROUP BY ALL HAVING count(*) > 5
