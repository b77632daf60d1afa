WITH
-- include: loading/accepted_rows
,
-- include: loading/timed_updates
FROM (
    -- The loaded tables take the names of the delivered ones, so that each report's own statement applies.
    WITH master_data AS (FROM ok_master_data), customers AS (FROM ok_customers), products AS (FROM ok_products),
         customer_orders AS (FROM ok_orders), orderitems AS (FROM ok_orderitems), inventory AS (FROM ok_inventory),
         order_returns AS (FROM ok_returns), returnitems AS (FROM ok_returnitems),
         shipments AS (
             SELECT s.* REPLACE (if(update_id IS NULL, delivered_at, time) AS delivered_at)
             FROM ok_shipments s LEFT JOIN winning_updates USING (shipment_id)
         )
    SELECT 'department_sales' AS report_name, count(*) AS row_count, coalesce(sum(total_revenue), 0) AS control_total
    FROM (
        -- include: reports/department_sales
    )
    UNION ALL SELECT 'monthly_performance', count(*), coalesce(sum(monthly_revenue), 0) FROM (
        -- include: reports/monthly_performance
    )
    UNION ALL SELECT 'low_stock', count(*), coalesce(sum(shortage_amount), 0)::BIGINT FROM (
        -- include: reports/low_stock
    )
    UNION ALL SELECT 'team_leaderboard', count(*), coalesce(sum(total_revenue), 0) FROM (
        -- include: reports/team_leaderboard
    )
    UNION ALL SELECT 'employee_ranking', count(*), coalesce(sum(total_revenue), 0) FROM (
        -- include: reports/employee_ranking
    )
    UNION ALL SELECT 'high_value_returns', count(*), coalesce(sum(refund_amount), 0) FROM (
        -- include: reports/high_value_returns
    )
    UNION ALL SELECT 'regional_department_revenue', count(*), coalesce(sum(regional_revenue), 0) FROM (
        -- include: reports/regional_department_revenue
    )
    UNION ALL SELECT 'customer_lifetime_value', count(*), coalesce(sum(total_spending), 0) FROM (
        -- include: reports/customer_lifetime_value
    )
    UNION ALL SELECT 'transit_outliers', count(*), coalesce(sum(days_in_transit), 0)::BIGINT FROM (
        -- include: reports/transit_outliers
    )
    UNION ALL SELECT 'delivery_outliers', count(*), coalesce(sum(delivery_time), 0)::BIGINT FROM (
        -- include: reports/delivery_outliers
    )
    UNION ALL SELECT 'multi_product_orders', count(*), coalesce(sum(product_count), 0)::BIGINT FROM (
        -- include: reports/multi_product_orders
    )
    UNION ALL SELECT 'order_drilldown', count(*), coalesce(sum(quantity), 0)::BIGINT FROM (
        -- include: reports/order_drilldown
    )
)
