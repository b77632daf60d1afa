SELECT product_id,
       round((sign(millionths) * ((2 * abs(millionths) + n) // (2 * n)))::DECIMAL(30, 0) * 0.000001, 2)::DECIMAL(18, 2)
           AS mean_price
FROM (SELECT product_id, (sum(unit_price) * 1000000)::HUGEINT AS millionths, count(*) AS n FROM orderitems GROUP BY ALL)
