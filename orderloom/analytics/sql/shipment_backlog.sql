WITH counted AS (
    SELECT warehouse_id, created_at::DATE AS opened, delivered_at::DATE AS closed, count(*) AS n
    FROM shipments
    WHERE delivered_at >= created_at OR (delivered_at IS NULL AND current_status NOT IN ('Delivered', 'Returned'))
    GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(opened), max(opened), INTERVAL 1 DAY))::DATE AS backlog_date FROM counted
)
SELECT warehouse_id, backlog_date,
       sum(if(opened = backlog_date, n, 0))::BIGINT AS opened_count,
       sum(if(closed = backlog_date, n, 0))::BIGINT AS delivered_count,
       sum(if(opened <= backlog_date AND (closed IS NULL OR closed > backlog_date), n, 0))::BIGINT AS open_count
FROM counted, calendar
GROUP BY ALL
