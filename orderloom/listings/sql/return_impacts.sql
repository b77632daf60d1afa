WITH
-- include: reports/graded_returns
SELECT return_id, refund_amount, total_items_returned, impact_level FROM graded_returns
