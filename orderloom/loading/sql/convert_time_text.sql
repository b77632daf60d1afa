WITH
-- include: loading/timed_inventory
,
-- include: loading/timed_updates
SELECT table_name, row_id, time AS converted_at,
       CASE WHEN text IS NULL THEN 'missing' WHEN time IS NULL THEN 'failed' ELSE 'converted' END AS outcome
FROM (
    SELECT 'inventory' AS table_name, write_id AS row_id, updated_at AS text, time FROM timed_inventory
    UNION ALL SELECT 'shipment_updates', update_id, text, time FROM timed_updates
)
