WITH sent AS (FROM customer_orders WHERE current_status IN ('Shipped', 'Delivered')),
cancelled AS (FROM customer_orders WHERE current_status = 'Cancelled')
SELECT order_id, 'sent_unpaid' AS finding
FROM sent ANTI JOIN (FROM payments WHERE current_status = 'Paid') USING (order_id)
UNION SELECT order_id, 'sent_without_shipment' FROM sent ANTI JOIN shipments USING (order_id)
UNION SELECT order_id, 'cancelled_with_shipment' FROM cancelled JOIN shipments USING (order_id)
UNION SELECT order_id, 'cancelled_with_return' FROM cancelled JOIN order_returns USING (order_id)
UNION SELECT order_id, 'delivered_before_shipped' FROM customer_orders JOIN shipments s USING (order_id)
      WHERE s.delivered_at < s.created_at
UNION SELECT order_id, 'return_before_delivery' FROM customer_orders JOIN order_returns r USING (order_id)
      WHERE r.created_at < (SELECT min(delivered_at) FROM shipments s WHERE s.order_id = r.order_id)
