SELECT *
FROM orderloom_customer_orders
JOIN (SELECT order_id, sum(quantity * unit_price) AS order_value FROM orderloom_orderitems GROUP BY order_id)
    USING (order_id)
WHERE current_status <> 'Cancelled'
