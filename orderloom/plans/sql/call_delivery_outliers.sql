WITH
-- include: reports/timed_deliveries
SELECT * RENAME (days AS delivery_time) FROM timed_deliveries WHERE days NOT BETWEEN 1 AND 6
