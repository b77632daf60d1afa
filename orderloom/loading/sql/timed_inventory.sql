-- The distinct stock counts with their time text read, as a common table expression for other statements.
timed_inventory AS (
    SELECT DISTINCT * EXCLUDE (parsed),
           if(updated_at IN (strftime(parsed, '%Y-%m-%d'), strftime(parsed, '%Y-%m-%d %H:%M:%S')) AND year(parsed) > 0,
              parsed, NULL) AS time
    FROM (SELECT *, try_strptime(updated_at, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS parsed FROM inventory)
)
