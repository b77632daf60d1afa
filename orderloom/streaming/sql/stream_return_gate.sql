SELECT write_id, return_id, orderitem_id, returned.quantity, ordered.quantity AS ordered_quantity,
       (returned.quantity > ordered.quantity) IS NOT TRUE AS accepted
FROM returnitems returned LEFT JOIN orderitems ordered USING (orderitem_id)
