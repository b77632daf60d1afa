WITH
-- include: reports/live_lines
SELECT *, rank() OVER (ORDER BY total_spending DESC) AS overall_rank,
       rank() OVER (PARTITION BY postal_code ORDER BY total_spending DESC) AS local_rank
FROM (
    SELECT customer_id, postal_code, sum(amount) AS total_spending FROM live_lines JOIN customers USING (customer_id)
    GROUP BY ALL
)
