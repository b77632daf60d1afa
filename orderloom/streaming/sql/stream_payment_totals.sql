SELECT created_at::DATE AS payment_date, coalesce(payment_method, 'unknown') AS payment_method,
       coalesce(current_status, 'unknown') AS current_status, count(*) AS payment_count,
       coalesce(sum(amount), 0) AS total_amount
FROM (SELECT DISTINCT * FROM payments WHERE created_at IS NOT NULL)
GROUP BY 1, 2, 3
