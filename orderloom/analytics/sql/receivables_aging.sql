SELECT coalesce(payment_method, 'unknown') AS payment_method,
       CASE WHEN age > 90 THEN '91+' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60' ELSE '0-30' END AS age_band,
       count(*) AS payment_count, coalesce(sum(amount), 0) AS open_amount
FROM (SELECT DISTINCT *, DATE '2025-12-31' - created_at::DATE AS age FROM payments WHERE current_status = 'Unpaid')
WHERE age >= 0 AND order_id IN (SELECT order_id FROM customer_orders WHERE current_status <> 'Cancelled')
GROUP BY 1, 2
