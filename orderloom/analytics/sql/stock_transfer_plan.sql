WITH
-- include: reports/positions
, known AS (
    SELECT *, reorder_threshold::BIGINT - quantity_on_hand AS gap FROM positions
    WHERE warehouse_id IN (SELECT entry_id FROM master_data WHERE entity = 'warehouses')
), needs AS (
    SELECT product_id, warehouse_id, gap AS n,
           sum(gap) OVER (PARTITION BY product_id ORDER BY gap DESC, warehouse_id) AS upto
    FROM known WHERE gap > 0
), offers AS (
    SELECT product_id, warehouse_id, n, sum(n) OVER (PARTITION BY product_id ORDER BY n DESC, warehouse_id) AS upto
    FROM (SELECT *, least(-gap, quantity_on_hand) AS n FROM known WHERE gap < 0 AND quantity_on_hand > 0)
)
SELECT product_id, offers.warehouse_id AS from_warehouse_id, needs.warehouse_id AS to_warehouse_id,
       (least(offers.upto, needs.upto) - greatest(offers.upto - offers.n, needs.upto - needs.n))::BIGINT AS units
FROM offers JOIN needs USING (product_id)
WHERE units > 0
