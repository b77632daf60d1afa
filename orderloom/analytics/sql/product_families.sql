WITH RECURSIVE
-- include: analytics/joint_purchases
, links AS (
    SELECT unnest([product_a, product_b]) AS here, unnest([product_b, product_a]) AS there
    FROM joint_purchases WHERE 10 * pair_orders >= orders_a + orders_b - pair_orders
), reach(product_id, here) AS (
    SELECT DISTINCT product_id, product_id FROM baskets
    UNION SELECT product_id, there FROM reach JOIN links USING (here)
)
SELECT product_id, min(here) AS family_id, count(*) AS family_size FROM reach GROUP BY ALL
