-- The distinct delivery updates with their time text read, and each shipment's winner, as common table expressions.
timed_updates AS (
    SELECT DISTINCT update_id, shipment_id, delivered_at AS text,
           if(delivered_at IN (strftime(parsed, '%Y-%m-%d'), strftime(parsed, '%Y-%m-%d %H:%M:%S'))
                 AND year(parsed) > 0,
              parsed, NULL) AS time
    FROM (SELECT *, try_strptime(delivered_at, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS parsed FROM shipment_updates)
), winning_updates AS (
    SELECT * FROM timed_updates WHERE text IS NULL OR time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY update_id DESC) = 1
)
