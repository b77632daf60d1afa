SELECT DISTINCT payment_id, order_id, customer_id, o.created_at AS ordered_at, p.created_at AS paid_at, amount
FROM payments p JOIN customer_orders o USING (order_id)
WHERE p.current_status = 'Paid' AND p.created_at BETWEEN o.created_at AND o.created_at + INTERVAL 3600 SECONDS
