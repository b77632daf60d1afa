WITH
-- include: reports/current_items
SELECT orderitem_id, l.quantity AS ordered_quantity, coalesce(sum(i.quantity), 0)::BIGINT AS returned_quantity,
       count(*) AS return_count, count(*) FILTER (r.order_id <> l.order_id) AS foreign_returns
FROM current_items i JOIN order_returns r USING (return_id) JOIN orderitems l USING (orderitem_id)
GROUP BY 1, 2
HAVING returned_quantity > ordered_quantity OR foreign_returns > 0
