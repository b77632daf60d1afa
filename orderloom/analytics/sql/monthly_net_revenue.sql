WITH
-- include: reports/live_lines
, earned AS (SELECT sales_month, sum(amount) AS amount FROM live_lines GROUP BY ALL),
refunded AS (
    SELECT strftime(r.created_at, '%Y-%m') AS sales_month, sum(refund_amount) AS amount
    FROM order_returns r JOIN customer_orders USING (order_id)
    WHERE current_status <> 'Cancelled' AND return_status = 'Refunded' AND refund_amount IS NOT NULL
    GROUP BY ALL
)
SELECT sales_month, coalesce(earned.amount, 0) AS gross_revenue, coalesce(refunded.amount, 0) AS refunds,
       gross_revenue - refunds AS net_revenue
FROM earned FULL JOIN refunded USING (sales_month)
