-- The mean refund to six places, as a common table expression for other statements.
mean_refund AS (
    SELECT (sign(millionths) * ((2 * abs(millionths) + n) // (2 * n)))::DECIMAL(30, 0) * 0.000001
    FROM (SELECT (sum(refund_amount) * 1000000)::HUGEINT AS millionths, count(refund_amount) AS n FROM order_returns)
)
