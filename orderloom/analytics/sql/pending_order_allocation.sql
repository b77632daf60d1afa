WITH
-- include: reports/positions
, queue AS (
    SELECT orderitem_id, order_id, product_id, quantity,
           sum(quantity) OVER (PARTITION BY product_id ORDER BY created_at, orderitem_id) AS wanted,
           (SELECT coalesce(sum(quantity_on_hand), 0) FROM positions p
            WHERE p.product_id = l.product_id AND quantity_on_hand > 0) AS stock
    FROM orderitems l JOIN customer_orders USING (order_id)
    WHERE current_status = 'Pending' AND quantity > 0
)
SELECT * EXCLUDE (wanted, stock), (least(wanted, stock) - least(wanted - quantity, stock))::BIGINT AS allocated,
       quantity - allocated AS backordered
FROM queue
