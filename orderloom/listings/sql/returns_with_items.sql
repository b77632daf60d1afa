WITH
-- include: reports/current_items
SELECT return_id, order_id, return_status, orderitem_id, quantity, reason
FROM order_returns JOIN current_items USING (return_id)
