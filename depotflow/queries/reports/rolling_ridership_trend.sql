WITH calendar AS (
    SELECT mode, route,
        unnest(generate_series(min(service_date), max(service_date), INTERVAL 1 DAY))::DATE AS service_date
    FROM daily_route_riders GROUP BY mode, route)
SELECT mode, route, service_date, riders, avg(riders) OVER (series ROWS 6 PRECEDING) AS mean_7d,
    avg(riders) OVER (series ROWS 27 PRECEDING) AS mean_28d
FROM calendar LEFT JOIN daily_route_riders USING (mode, route, service_date)
WINDOW series AS (PARTITION BY mode, route ORDER BY service_date)
