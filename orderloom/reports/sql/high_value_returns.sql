WITH
-- include: reports/graded_returns
,
-- include: reports/mean_refund
SELECT * EXCLUDE (items) FROM graded_returns
WHERE items > 0 AND refund_amount > (FROM mean_refund)
ORDER BY refund_amount DESC
