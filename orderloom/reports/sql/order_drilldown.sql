-- include: listings/lines_with_customer_name
WHERE (customer_id, order_id) = (1, 26)
