WITH
-- include: reports/live_lines
,
-- include: reports/current_items
, returned AS (
    SELECT product_id, sum(i.quantity) AS units
    FROM current_items i JOIN order_returns USING (return_id) JOIN live_lines USING (orderitem_id)
    WHERE return_status <> 'Rejected' GROUP BY ALL
)
SELECT product_id, units_sold, coalesce(units, 0)::BIGINT AS units_returned,
       if(units_sold > 0, units_returned / units_sold, NULL) AS return_rate
FROM (SELECT product_id, sum(quantity)::BIGINT AS units_sold FROM live_lines GROUP BY ALL)
LEFT JOIN returned USING (product_id)
