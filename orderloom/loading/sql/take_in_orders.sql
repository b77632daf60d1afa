WITH
-- include: loading/accepted_rows
,
-- include: loading/order_statements
FROM order_statements
