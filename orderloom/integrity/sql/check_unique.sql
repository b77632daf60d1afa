WITH
-- include: integrity/model_rows
, alternate_keys(table_name, first_part, second_part) AS (VALUES
    ('customers', 'telephone', NULL), ('customers', 'email', NULL),
    ('warehouses', 'warehouse_name', NULL),
    ('teams', 'team_name', NULL),
    ('employees', 'telephone', NULL), ('employees', 'email', NULL),
    ('prod_department', 'department_name', NULL),
    ('orderitems', 'order_id', 'product_id'),
    ('reviews', 'customer_id', 'product_id'),
    ('order_returns', 'order_id', NULL)
), held AS (
    SELECT table_name, 'unique:' || concat_ws(',', first_part, second_part) AS rule, row_key,
           lower(strip_accents(cells ->> first_part)) || '/' || if(second_part IS NULL, '', cells ->> second_part)
               AS value
    FROM (SELECT DISTINCT * FROM model_rows) JOIN alternate_keys USING (table_name)
)
SELECT DISTINCT table_name, rule, row_key
FROM held WHERE value IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY table_name, rule, value) > 1
