SELECT DISTINCT 'returnitems' AS table_name, 'return_quantity' AS rule,
       coalesce(return_id::TEXT, 'null') || '/' || orderitem_id AS row_key
FROM returnitems returned JOIN orderitems ordered USING (orderitem_id)
WHERE returned.quantity > ordered.quantity
