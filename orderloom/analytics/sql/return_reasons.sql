WITH
-- include: reports/current_items
SELECT *, item_count / sum(item_count) OVER (PARTITION BY department_id) AS share
FROM (
    SELECT department_id, coalesce(nullif(lower(trim(reason, ' ')), ''), 'not given') AS reason, count(*) AS item_count,
           coalesce(sum(i.quantity), 0)::BIGINT AS units
    FROM current_items i JOIN orderitems USING (orderitem_id) JOIN products USING (product_id)
    GROUP BY 1, 2
)
