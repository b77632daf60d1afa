WITH
-- include: reports/current_items
, worth AS (
    SELECT return_id, sum(least(i.quantity, l.quantity) * unit_price::DECIMAL(28, 2)) AS amount
    FROM current_items i JOIN orderitems l USING (orderitem_id)
    WHERE i.quantity > 0 AND l.quantity > 0
    GROUP BY ALL
)
SELECT return_id, order_id, refund_amount, coalesce(amount, 0) AS items_value, refund_amount - items_value AS excess
FROM order_returns LEFT JOIN worth USING (return_id)
WHERE return_status = 'Refunded' AND excess > 0
