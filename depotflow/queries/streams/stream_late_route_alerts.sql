WITH judged AS (
    SELECT DISTINCT report_date, seq, route, service_date + scheduled_arrival_time::TIME AS due_at,
        lower(trim(on_time_status, ' ')) AS status
    FROM arrival_lines WHERE route IS NOT NULL AND due_at IS NOT NULL AND status IN ('on time', 'early', 'late'))
SELECT route, window_start, count(*) AS lines, count(*) FILTER (status = 'late') AS late_lines
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, due_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM judged)
GROUP BY ALL
HAVING lines >= 5 AND 2 * late_lines > lines
