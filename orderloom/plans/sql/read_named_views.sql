SELECT 'view_department_sales' AS view_name, count(*) AS row_count, coalesce(sum(total_revenue), 0) AS control_total
FROM (
    -- include: reports/department_sales
)
UNION ALL SELECT 'view_monthly_performance', count(*), coalesce(sum(monthly_revenue), 0) FROM (
    -- include: reports/monthly_performance
)
UNION ALL SELECT 'view_low_stock_tracker', count(*), coalesce(sum(shortage_amount), 0)::DECIMAL(38, 2) FROM (
    -- include: reports/low_stock
)
UNION ALL SELECT 'view_teams_leaderboard', count(*), coalesce(sum(total_revenue), 0) FROM (
    -- include: reports/team_leaderboard
)
