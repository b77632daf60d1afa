WITH
-- include: loading/timed_inventory
, counts AS (
    SELECT *, date_trunc('month', time) AS month FROM timed_inventory JOIN products USING (product_id)
    WHERE time IS NOT NULL AND quantity_on_hand IS NOT NULL
        AND warehouse_id IN (SELECT entry_id FROM master_data WHERE entity = 'warehouses')
), months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS ending FROM counts
), standing AS (
    FROM months JOIN counts ON month <= ending
    QUALIFY row_number() OVER (PARTITION BY ending, product_id, warehouse_id ORDER BY time DESC, write_id DESC) = 1
)
SELECT strftime(ending, '%Y-%m') AS stock_month, warehouse_id, department_id, count(*) AS position_count,
       count(*) FILTER (month < ending) AS carried_positions, sum(greatest(quantity_on_hand, 0))::BIGINT AS units,
       sum(greatest(quantity_on_hand, 0) * unit_price::DECIMAL(28, 2)) AS stock_value
FROM standing GROUP BY ALL
