WITH findings AS (
    FROM (
        -- include: integrity/check_primary_key
    ) UNION ALL FROM (
        -- include: integrity/check_unique
    ) UNION ALL FROM (
        -- include: integrity/check_foreign_key
    ) UNION ALL FROM (
        -- include: integrity/check_not_null
    ) UNION ALL FROM (
        -- include: integrity/check_enum
    ) UNION ALL FROM (
        -- include: integrity/check_predicate
    ) UNION ALL FROM (
        -- include: integrity/check_type_bounds
    ) UNION ALL FROM (
        -- include: integrity/check_return_quantity
    )
), sizes AS (
    WITH
    -- include: integrity/model_rows
    SELECT table_name, count(*) AS table_rows FROM model_rows GROUP BY ALL
)
SELECT table_name, rule, count(*) AS offending_keys, table_rows, 1000 * count(*) / table_rows AS per_thousand
FROM findings JOIN sizes USING (table_name)
GROUP BY table_name, rule, table_rows
