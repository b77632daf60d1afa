WITH
-- include: reports/live_lines
, due AS (SELECT order_id, sum(amount) AS amount FROM live_lines GROUP BY ALL),
paid AS (SELECT order_id, sum(amount) AS amount
      FROM (SELECT DISTINCT * FROM payments) WHERE current_status = 'Paid' GROUP BY ALL)
SELECT order_id, coalesce(due.amount, 0) AS amount_due, coalesce(paid.amount, 0) AS amount_paid,
       amount_due - amount_paid AS balance,
       CASE WHEN balance = 0 THEN 'settled' WHEN balance < 0 THEN 'overpaid' WHEN amount_paid = 0 THEN 'unpaid'
            ELSE 'underpaid' END AS outcome
FROM customer_orders LEFT JOIN due USING (order_id) LEFT JOIN paid USING (order_id)
