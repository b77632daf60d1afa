WITH strays AS (
    SELECT DISTINCT * FROM payments ANTI JOIN customer_orders USING (order_id) WHERE current_status = 'Paid'
), balances AS (
    -- include: analytics/payment_reconciliation
), candidates AS (
    SELECT payment_id, o.order_id, o.created_at, count(*) OVER (PARTITION BY o.order_id) AS suitors
    FROM balances JOIN customer_orders o USING (order_id) JOIN strays p ON p.amount = balance
    WHERE balance > 0 AND p.created_at BETWEEN o.created_at AND o.created_at + INTERVAL 14 DAY
)
SELECT payment_id, amount, count(c.order_id) AS candidate_count,
       first(c.order_id ORDER BY c.created_at DESC, c.order_id) AS proposed_order_id,
       CASE coalesce(sum(suitors), 0) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'unique' ELSE 'ambiguous' END AS outcome
FROM strays LEFT JOIN candidates c USING (payment_id)
GROUP BY payment_id, amount
