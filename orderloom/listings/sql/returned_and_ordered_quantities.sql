WITH
-- include: reports/current_items
SELECT return_id, orderitem_id, i.quantity, l.quantity AS ordered_quantity
FROM current_items i LEFT JOIN orderitems l USING (orderitem_id)
