WITH
-- include: analytics/joint_purchases
SELECT *, pair_orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets) / (orders_a::DOUBLE * orders_b) AS lift
FROM joint_purchases
