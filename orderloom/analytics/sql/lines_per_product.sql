SELECT product_id, count(*) AS lines FROM orderitems GROUP BY ALL
