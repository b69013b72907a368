WITH route_days AS (
    SELECT 'stored_arrivals' AS table_name, route, service_date AS day FROM stored_arrivals
    UNION SELECT 'stored_runtimes', route, starttime::DATE FROM stored_runtimes
    UNION SELECT 'stored_stop_counts', route, counted_at::DATE FROM stored_stop_counts
    UNION SELECT 'stored_block_riders', route, service_date FROM stored_block_riders
    UNION SELECT 'stored_ferry_riders', route_id::VARCHAR, service_date FROM stored_ferry_riders)
SELECT table_name, route, a.day + 1 AS gap_start, min(b.day) - 1 AS gap_end, (min(b.day) - a.day - 1)::INT AS gap_days
FROM route_days a JOIN route_days b USING (table_name, route)
WHERE b.day > a.day
GROUP BY table_name, route, a.day
HAVING gap_days > 0
