SELECT return_id, return_status, refund_amount FROM order_returns ORDER BY refund_amount DESC NULLS LAST, return_id
