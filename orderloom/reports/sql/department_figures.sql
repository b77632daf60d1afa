-- The department report's columns from "totals". DuckDB divides decimals as doubles, so the mean is taken in integers.
SELECT department_name, lines AS total_items_sold, coalesce(units, 0)::BIGINT AS total_quantity,
       coalesce(revenue, 0) AS total_revenue,
       coalesce(round((sign(millionths) * ((2 * abs(millionths) + lines) // (2 * lines)))::DECIMAL(30, 0) * 0.000001,
             2), 0)
           ::DECIMAL(18, 2) AS avg_item_price
FROM totals
