-- The delivery updates, review edits and recounts with their outcomes, as common table expressions that follow the
-- accepted rows.
-- include: loading/timed_updates
, attempts(table_name, statement_id, row_key, failure) AS (
    SELECT 'shipments', update_id, [shipment_id],
           CASE WHEN order_id IS NULL THEN 'no_row' WHEN text IS NOT NULL AND time IS NULL THEN 'refused' END
    FROM timed_updates LEFT JOIN ok_shipments USING (shipment_id)
    UNION
    SELECT 'reviews', write_id, [review_id],
           CASE WHEN (review_id IN (SELECT review_id FROM ok_reviews)) IS NOT TRUE THEN 'no_row'
                WHEN (rating BETWEEN 1 AND 5) IS NOT TRUE OR updated_at IS NULL OR strlen(review_comment) > 65535
                THEN 'refused' END
    FROM reviews ANTI JOIN ok_reviews USING (write_id)
    UNION
    SELECT 'inventory', write_id, [product_id, warehouse_id],
           if(quantity_on_hand IS NOT NULL AND reorder_threshold IS NOT NULL
                  AND (updated_at IS NULL OR time IS NOT NULL) AND product_id IN (SELECT product_id FROM ok_products)
                  AND warehouse_id IN (SELECT entry_id FROM ok_warehouses),
              NULL, 'refused')
    FROM timed_inventory ANTI JOIN ok_inventory USING (write_id)
), corrections AS (
    SELECT table_name, statement_id,
           coalesce(failure, if(statement_id = max(statement_id) OVER (PARTITION BY table_name, row_key, failure),
                                'applied', 'superseded')) AS outcome
    FROM attempts
)
