WITH by_seller AS (
    SELECT employee_id, count(*) AS orders, sum(order_value) AS revenue
    FROM orderloom_valued_orders
    GROUP BY employee_id
)
SELECT team_name, sum(orders) AS total_orders, sum(revenue) AS total_revenue
FROM by_seller
JOIN orderloom_employees seller ON seller.entry_id = employee_id
JOIN orderloom_teams team ON team.entry_id = team_id
WHERE team_type = 'Sales'
GROUP BY team_name
ORDER BY total_revenue DESC, team_name
