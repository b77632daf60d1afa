-- Live lines with their seller and team, as common table expressions for other statements.
-- include: reports/live_lines
, credited_lines AS (
    SELECT order_id, amount, seller.first_name || ' ' || seller.last_name AS employee_name, team.team_name,
           team.team_type
    FROM live_lines
    JOIN master_data seller ON seller.entity = 'employees' AND seller.entry_id = employee_id
    JOIN master_data team ON team.entity = 'teams' AND team.entry_id = seller.team_id
)
