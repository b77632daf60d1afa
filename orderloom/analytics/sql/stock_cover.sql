WITH
-- include: reports/live_lines
,
-- include: reports/positions
, stock AS (SELECT product_id, sum(quantity_on_hand) AS units FROM positions WHERE quantity_on_hand > 0 GROUP BY ALL),
sold AS (
    SELECT product_id, sum(quantity) AS units
    FROM live_lines WHERE DATE '2025-12-31' - created_at::DATE BETWEEN 0 AND 89
    GROUP BY ALL
)
SELECT product_id, coalesce(stock.units, 0)::BIGINT AS units_on_hand, coalesce(sold.units, 0)::BIGINT AS units_sold_90d,
       if(units_sold_90d > 0, 90 * units_on_hand / units_sold_90d, NULL) AS days_of_cover
FROM products LEFT JOIN stock USING (product_id) LEFT JOIN sold USING (product_id)
