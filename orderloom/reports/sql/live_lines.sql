-- The lines of orders that aren't cancelled, as a common table expression for other statements.
live_lines AS (
    SELECT l.*, l.quantity * l.unit_price::DECIMAL(28, 2) AS amount, o.customer_id, o.employee_id, o.created_at,
           strftime(o.created_at, '%Y-%m') AS sales_month
    FROM orderitems l JOIN customer_orders o USING (order_id)
    WHERE o.current_status <> 'Cancelled'
)
