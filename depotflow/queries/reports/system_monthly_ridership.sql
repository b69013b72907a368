WITH monthly AS (
    SELECT source, date_trunc('month', day)::DATE AS month_start, sum(n)::BIGINT AS riders, count(DISTINCT day) AS days,
        count(DISTINCT route) AS routes, sum(n) / count(DISTINCT day) AS riders_per_day
    FROM (
        SELECT 'bus_manual' AS source, route, service_date AS day, riders AS n FROM stored_block_riders
        UNION ALL SELECT 'bus_counted', route, counted_at::DATE, boardings FROM stored_stop_counts
        UNION ALL SELECT 'ferry', route_id::VARCHAR, service_date, riders FROM stored_ferry_riders)
    WHERE n >= 0
    GROUP BY ALL)
SELECT m.*, m.riders_per_day / nullif(earlier.riders_per_day, 0) AS change_ratio
FROM monthly m
LEFT JOIN monthly earlier ON earlier.source = m.source AND earlier.month_start + INTERVAL 1 MONTH = m.month_start
