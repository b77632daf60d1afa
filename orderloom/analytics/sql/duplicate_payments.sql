WITH paid AS (SELECT DISTINCT * FROM payments WHERE current_status = 'Paid' AND amount > 0)
SELECT *,
       (SELECT sum(amount) FROM paid WHERE paid.order_id = charge.order_id)
       - (SELECT sum(quantity * unit_price::DECIMAL(28, 2)) FROM orderitems l WHERE l.order_id = charge.order_id)
       AS overpaid_by
FROM (
    SELECT order_id, lower(payment_method) AS payment_method, amount,
           count(*) AS times_paid, min(payment_id) AS first_payment_id
    FROM paid GROUP BY 1, 2, 3
) charge
WHERE times_paid > 1 AND overpaid_by > 0
