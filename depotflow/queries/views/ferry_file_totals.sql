-- Each ferry log's own riders per day.
SELECT route_id, service_date, file_path, sum(boardings)::BIGINT AS riders
FROM ferry_trips
WHERE service_date IS NOT NULL
GROUP BY ALL
