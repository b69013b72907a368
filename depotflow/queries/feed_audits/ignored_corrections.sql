WITH versions AS (
    SELECT 'arrivals' AS feed, report_date, seq, service_date AS day,
        (route, block_id, scheduled_arrival_time)::VARCHAR AS line_key,
        [stop, actual_arrival_time, scheduled_departure_time, actual_departure_time, on_time_status, vehicle] AS content
    FROM arrival_lines WHERE fault IS NULL
    UNION ALL
    SELECT 'runtimes', report_date, seq, starttime::DATE, (busid, starttime)::VARCHAR, [route, endtime::VARCHAR]
    FROM runtime_lines WHERE fault IS NULL
    UNION ALL
    SELECT 'ridership', report_date, seq, counted_at::DATE, (vehicle, route, stop, counted_at)::VARCHAR,
        [latitude::VARCHAR, longitude::VARCHAR, boardings::VARCHAR, alightings::VARCHAR]
    FROM ridership_lines WHERE fault IS NULL),
corrected AS (
    SELECT feed, day, max(report_date) - min(report_date) AS days_later
    FROM versions GROUP BY feed, day, line_key
    HAVING first(content ORDER BY report_date, seq DESC) IS DISTINCT FROM last(content ORDER BY report_date, seq))
SELECT feed, day AS service_date, count(*) AS corrected_keys, max(days_later)::INT AS max_days_later
FROM corrected
GROUP BY ALL
