SELECT service_date, route, block_id, scheduled_arrival_time, count(DISTINCT stop) AS stops,
    count(DISTINCT (report_date, seq)) AS lines, first(stop ORDER BY report_date, seq DESC) AS kept_stop
FROM arrival_lines
WHERE fault IS NULL
GROUP BY ALL
HAVING stops > 1
