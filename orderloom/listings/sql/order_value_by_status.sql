SELECT current_status,
       (sign(millionths) * ((2 * abs(millionths) + n) // (2 * n)))::DECIMAL(31, 0) * 0.000001 AS avg_order_value
FROM (
    SELECT current_status, (sum(quantity * unit_price::DECIMAL(28, 2)) * 1000000)::HUGEINT AS millionths,
           count(DISTINCT order_id) AS n
    FROM orderitems JOIN customer_orders USING (order_id) GROUP BY ALL
)
