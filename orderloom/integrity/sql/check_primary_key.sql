WITH
-- include: integrity/model_rows
SELECT table_name, if(key_is_complete, 'duplicate_key', 'null_key') AS rule, row_key
FROM model_rows
GROUP BY table_name, row_key, key_is_complete
HAVING count(*) > 1 OR NOT key_is_complete
