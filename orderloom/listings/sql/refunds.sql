SELECT return_id, order_id, coalesce(refund_amount, 0) AS refund_amount FROM order_returns
