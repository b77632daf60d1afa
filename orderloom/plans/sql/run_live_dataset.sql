WITH
-- include: loading/accepted_rows
,
-- include: loading/order_statements
,
-- include: loading/corrections
, refused AS (
    FROM order_statements WHERE outcome <> 'stored'
), applied AS (
    SELECT table_name, statement_id AS write_id FROM corrections WHERE outcome = 'applied'
), all_lines AS (
    FROM ok_orderitems WHERE order_id NOT IN (SELECT order_id FROM refused WHERE table_name = 'orderitems')
), all_shipments AS (
    FROM ok_shipments WHERE order_id NOT IN (SELECT order_id FROM refused WHERE table_name = 'shipments')
), recounts AS (
    FROM timed_inventory WHERE write_id IN (SELECT write_id FROM applied WHERE table_name = 'inventory')
), edits AS (
    SELECT DISTINCT * FROM reviews WHERE write_id IN (SELECT write_id FROM applied WHERE table_name = 'reviews')
)
-- At each stage the stored tables take the names of the delivered ones, so that each report's own statement applies.
FROM (
    WITH master_data AS (FROM ok_master_data), products AS (FROM ok_products)
    SELECT 'loaded', * FROM (
        WITH customer_orders AS (FROM ok_orders ANTI JOIN new_orders USING (order_id)),
             orderitems AS (FROM ok_orderitems ANTI JOIN new_orders USING (order_id)),
             shipments AS (FROM ok_shipments ANTI JOIN new_orders USING (order_id)),
             inventory AS (FROM ok_inventory), reviews AS (FROM ok_reviews)
        -- include: plans/watched_objects
    )
    UNION ALL SELECT 'inserted', * FROM (
        WITH customer_orders AS (FROM ok_orders), orderitems AS (FROM all_lines), shipments AS (FROM all_shipments),
             inventory AS (FROM ok_inventory), reviews AS (FROM ok_reviews)
        -- include: plans/watched_objects
    )
    UNION ALL SELECT 'updated', * FROM (
        WITH customer_orders AS (FROM ok_orders), orderitems AS (FROM all_lines),
             shipments AS (
                 SELECT s.* REPLACE (if(update_id IS NULL, delivered_at, time) AS delivered_at)
                 FROM all_shipments s LEFT JOIN winning_updates USING (shipment_id)
             ),
             inventory AS (FROM ok_inventory UNION ALL FROM recounts),
             reviews AS (
                 SELECT coalesce(e.rating, r.rating) AS rating FROM ok_reviews r LEFT JOIN edits e USING (review_id)
             )
        -- include: plans/watched_objects
    )
) AS figures(stage, object_name, row_count, control_total)
