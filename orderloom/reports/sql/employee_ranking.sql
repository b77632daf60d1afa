WITH
-- include: reports/credited_lines
, earned AS (SELECT team_name, employee_name, sum(amount) AS total_revenue FROM credited_lines GROUP BY ALL)
SELECT 1 + (SELECT count(*) FROM earned other WHERE other.total_revenue > own.total_revenue) AS overall_rank,
       own.*,
       1 + (SELECT count(*) FROM earned other
            WHERE other.total_revenue > own.total_revenue AND other.team_name IS NOT DISTINCT FROM own.team_name)
                AS team_rank
FROM earned own
ORDER BY 1
