-- Every delivered row of the model as its table's name, its key as text and a JSON object of its values,
-- as a common table expression for the audits.
model_rows(table_name, row_key, key_is_complete, cells) AS (
    SELECT entity, coalesce(postal_code, 'null'), postal_code IS NOT NULL, to_json(t) FROM master_data t
    WHERE entity = 'locations'
    UNION ALL SELECT entity, entry_id::TEXT, true, to_json(t) FROM master_data t
    WHERE entity IN ('warehouses', 'teams', 'employees', 'prod_department')
    UNION ALL SELECT entity, coalesce(status_name, 'null'), status_name IS NOT NULL, to_json(t) FROM master_data t
    WHERE entity IN ('order_status', 'payment_status', 'shipment_status', 'return_status')
    UNION ALL SELECT 'customers', customer_id::TEXT, true, to_json(t) FROM customers t
    UNION ALL SELECT 'products', product_id::TEXT, true, to_json(t) FROM products t
    UNION ALL SELECT 'customer_orders', order_id::TEXT, true, to_json(t) FROM customer_orders t
    UNION ALL SELECT 'orderitems', orderitem_id::TEXT, true, to_json(t) FROM orderitems t
    UNION ALL SELECT 'payments', payment_id::TEXT, true, to_json(t) FROM payments t
    UNION ALL SELECT 'shipments', shipment_id::TEXT, true, to_json(t) FROM shipments t
    UNION ALL SELECT 'order_returns', return_id::TEXT, true, to_json(t) FROM order_returns t
    UNION ALL SELECT 'reviews', coalesce(review_id::TEXT, 'null'), review_id IS NOT NULL, to_json(t) FROM reviews t
    UNION ALL SELECT 'inventory', coalesce(product_id::TEXT, 'null') || '/' || coalesce(warehouse_id::TEXT, 'null'),
                     product_id IS NOT NULL AND warehouse_id IS NOT NULL, to_json(t) FROM inventory t
    UNION ALL SELECT 'returnitems', coalesce(return_id::TEXT, 'null') || '/' || coalesce(orderitem_id::TEXT, 'null'),
                     return_id IS NOT NULL AND orderitem_id IS NOT NULL, to_json(t) FROM returnitems t
)
