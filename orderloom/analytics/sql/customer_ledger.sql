WITH entries AS (
    SELECT customer_id, 'order' AS entry_type, order_id AS entry_id, created_at AS booked_at,
           sum(quantity * unit_price::DECIMAL(28, 2)) AS amount
    FROM customer_orders JOIN orderitems USING (order_id) WHERE current_status <> 'Cancelled' GROUP BY ALL
    UNION ALL
    SELECT customer_id, 'payment', payment_id, coalesce(p.created_at, o.created_at), -amount
    FROM (SELECT DISTINCT * FROM payments) p JOIN customer_orders o USING (order_id)
    WHERE p.current_status = 'Paid' AND amount IS NOT NULL
), booked AS (
    SELECT customer_id, row_number() OVER account AS entry_number, * EXCLUDE (customer_id),
           sum(amount) OVER account AS balance
    FROM entries WINDOW account AS (PARTITION BY customer_id ORDER BY booked_at, entry_type, entry_id)
), spells AS (
    SELECT *, count(*) FILTER (balance <= 0) OVER (PARTITION BY customer_id ORDER BY entry_number) AS spell FROM booked
)
SELECT * EXCLUDE (spell),
       if(balance > 0, min(booked_at) FILTER (balance > 0) OVER (PARTITION BY customer_id, spell), NULL) AS owing_since
FROM spells
