WITH sorted AS (
    SELECT CASE WHEN o.order_id IS NULL THEN 'unknown_order' WHEN current_status = 'Cancelled' THEN 'cancelled'
                WHEN team.entry_id IS NULL THEN 'no_team' WHEN team.team_type = 'Sales' THEN 'sales_team'
                ELSE 'other_team' END AS bucket,
           quantity * unit_price::DECIMAL(28, 2) AS amount
    FROM orderitems l
    LEFT JOIN customer_orders o ON o.order_id = l.order_id
    LEFT JOIN (FROM master_data WHERE entity = 'employees') seller ON seller.entry_id = employee_id
    LEFT JOIN (FROM master_data WHERE entity = 'teams') team ON team.entry_id = seller.team_id
)
SELECT bucket, count(amount) AS line_count, coalesce(sum(amount), 0) AS revenue
FROM (SELECT unnest(['unknown_order', 'cancelled', 'no_team', 'sales_team', 'other_team']) AS bucket)
LEFT JOIN sorted USING (bucket)
GROUP BY ALL
