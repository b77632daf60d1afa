SELECT strftime(created_at, '%Y-%m') AS sales_month, count(*) AS placed_orders,
       count(*) FILTER (NOT live) AS cancelled_orders,
       count(*) FILTER (live AND order_id IN (SELECT order_id FROM payments WHERE current_status = 'Paid'))
           AS paid_orders,
       count(*) FILTER (live AND shipped) AS shipped_orders,
       count(*) FILTER (live AND shipped
             AND order_id NOT IN (SELECT order_id FROM shipments WHERE delivered_at IS NULL))
           AS completed_orders,
       count(*) FILTER (live AND order_id IN (SELECT order_id FROM order_returns)) AS returned_orders
FROM (
    SELECT *, current_status <> 'Cancelled' AS live, order_id IN (SELECT order_id FROM shipments) AS shipped
    FROM customer_orders
)
GROUP BY 1
