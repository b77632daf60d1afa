-- Every return with its units and impact level, as common table expressions for other statements.
-- include: reports/current_items
, graded_returns AS (
    SELECT return_id, order_id, units AS total_items_returned, refund_amount, items,
           if(refund_amount > 350 OR units >= 10, 'Critical Loss',
              if(refund_amount > 50 OR units >= 5, 'Significant', 'Minor')) AS impact_level
    FROM order_returns
    LEFT JOIN (SELECT return_id, sum(quantity)::BIGINT AS units, count(*) AS items FROM current_items GROUP BY ALL)
        USING (return_id)
)
