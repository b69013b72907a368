WITH fed AS (
    SELECT 'arrivals' AS feed, service_date, [route, block_id, scheduled_arrival_time] AS rest
    FROM arrival_lines WHERE fault IS NULL
    UNION SELECT 'runtimes', starttime::DATE, [busid, starttime::VARCHAR] FROM runtime_lines WHERE fault IS NULL
    UNION SELECT 'ridership', counted_at::DATE, [vehicle, route, stop, counted_at::VARCHAR]
    FROM ridership_lines WHERE fault IS NULL),
kept AS (
    SELECT 'arrivals' AS feed, service_date, [route, block_id, scheduled_arrival_time] AS rest FROM stored_arrivals
    UNION ALL SELECT 'runtimes', starttime::DATE, [busid, starttime::VARCHAR] FROM stored_runtimes
    UNION ALL SELECT 'ridership', counted_at::DATE, [vehicle, route, stop, counted_at::VARCHAR] FROM stored_stop_counts)
SELECT feed, service_date, count(kept.rest) AS stored_rows, count(fed.rest) AS feed_keys,
    count(*) - count(kept.rest) AS missing_keys
FROM fed FULL JOIN kept USING (feed, service_date, rest)
GROUP BY ALL
HAVING stored_rows > 0 AND missing_keys > 0
