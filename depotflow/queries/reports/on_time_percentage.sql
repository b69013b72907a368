SELECT ['route_month', 'route', NULL, 'network'][grouping(route, month_start) + 1] AS level, route, month_start,
    count(*) AS scheduled, count(*) FILTER (status = 'on time') AS on_time, count(*) FILTER (status = 'early') AS early,
    count(*) FILTER (status = 'late') AS late, count(*) FILTER (status = 'missing') AS missing,
    100 * on_time / nullif(on_time + early + late, 0) AS on_time_pct
FROM (SELECT *, date_trunc('month', service_date)::DATE AS month_start FROM timed_calls)
GROUP BY ROLLUP (route, month_start)
HAVING count(*) > 0
