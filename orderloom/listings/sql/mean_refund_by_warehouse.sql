SELECT warehouse_id, (sign(millionths) * ((2 * abs(millionths) + n) // (2 * n)))::DECIMAL(31, 0) * 0.000001
       AS mean_refund
FROM (
    SELECT warehouse_id, (sum(refund_amount) * 1000000)::HUGEINT AS millionths, count(refund_amount) AS n
    FROM order_returns GROUP BY ALL
)
