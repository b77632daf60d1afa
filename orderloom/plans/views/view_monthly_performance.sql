SELECT left(CAST(CAST(created_at AS DATE) AS STRING), 7) AS sales_month, count(*) AS total_orders,
    sum(order_value) AS monthly_revenue, count(DISTINCT customer_id) AS unique_customers_served,
    sum(order_value) / count(*) AS avg_order_value
FROM orderloom_valued_orders
GROUP BY sales_month
ORDER BY sales_month DESC
