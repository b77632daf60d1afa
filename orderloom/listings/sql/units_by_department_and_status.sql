SELECT department_id, current_status, sum(quantity)::BIGINT AS units
FROM orderitems JOIN customer_orders USING (order_id) JOIN products USING (product_id)
GROUP BY ALL
