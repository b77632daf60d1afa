WITH
-- include: reports/mean_refund
SELECT return_id, order_id, refund_amount FROM order_returns WHERE refund_amount > (FROM mean_refund)
