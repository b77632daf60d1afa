WITH counts AS (
    SELECT DISTINCT product_id, warehouse_id, write_id, reorder_threshold::BIGINT - quantity_on_hand AS gap
    FROM inventory WHERE COLUMNS(* EXCLUDE (updated_at)) IS NOT NULL
), ended AS (
    SELECT *, min(write_id) FILTER (gap <= 0) OVER (PARTITION BY product_id, warehouse_id ORDER BY write_id DESC)
           AS ended_by
    FROM counts
)
SELECT product_id, warehouse_id, min(write_id) AS first_write_id, count(*) AS short_counts,
       max(gap) AS deepest_shortage, ended_by AS ended_by_write_id
FROM ended WHERE gap > 0
GROUP BY ALL
