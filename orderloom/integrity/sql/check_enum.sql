SELECT entity AS table_name, 'enum:state' AS rule, coalesce(postal_code, 'null') AS row_key
FROM master_data WHERE entity = 'locations' AND state NOT IN ('Berlin', 'Hamburg', 'Brandenburg')
UNION
SELECT entity, 'enum:team_type', entry_id::TEXT
FROM master_data WHERE entity = 'teams' AND team_type NOT IN ('Sales', 'HR', 'IT', 'Logistics')
