SELECT route, stop, count(*) AS headways, avg(gap) AS mean_headway_s, count(*) FILTER (gap < 300) AS bunched,
    sum(gap * gap) / nullif(2 * sum(gap), 0) AS expected_wait_s
FROM (
    SELECT route, stop, epoch(arrived_at - lag(arrived_at) OVER (PARTITION BY route, stop ORDER BY arrived_at)) AS gap
    FROM timed_calls WHERE stop IS NOT NULL AND delay_s IS NOT NULL)
WHERE gap <= 7200
GROUP BY ALL
