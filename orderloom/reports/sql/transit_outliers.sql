WITH
-- include: reports/timed_deliveries
SELECT * RENAME (days AS days_in_transit) FROM timed_deliveries WHERE days NOT BETWEEN 2 AND 4 ORDER BY 4 DESC
