WITH shipped AS (
    SELECT order_id, count(*) AS n, min(created_at) AS first_shipped_at,
           if(count(delivered_at) = count(*), max(delivered_at), NULL) AS completed_at
    FROM shipments GROUP BY order_id
)
SELECT order_id, o.created_at AS ordered_at,
       (SELECT min(created_at) FROM payments p WHERE p.order_id = o.order_id AND p.current_status = 'Paid')
           AS first_paid_at,
       coalesce(n, 0) AS shipment_count, first_shipped_at, completed_at,
       (SELECT min(created_at) FROM order_returns r WHERE r.order_id = o.order_id) AS first_return_at,
       (completed_at::DATE - o.created_at::DATE)::INTEGER AS days_to_complete
FROM customer_orders o LEFT JOIN shipped USING (order_id)
