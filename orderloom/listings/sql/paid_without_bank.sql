SELECT DISTINCT payment_id, order_id, payment_method, amount
FROM payments WHERE current_status = 'Paid' AND payment_method <> 'transfer'
