SELECT orderitem_id, l.order_id, quantity * unit_price::DECIMAL(28, 2) AS line_amount, customer_id, created_at,
       current_status
FROM orderitems l LEFT JOIN customer_orders o ON o.order_id = l.order_id AND current_status <> 'Cancelled'
