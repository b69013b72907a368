WITH usual AS (
    SELECT *, count(*) OVER peers AS n, list_sort(list(riders) OVER peers)[(n + 1) // 2] AS usual_riders
    FROM daily_route_riders WINDOW peers AS (PARTITION BY mode, route, isodow(service_date)))
SELECT mode, route, service_date, riders, usual_riders,
    list_sort(list(abs(riders - usual_riders)) OVER (PARTITION BY mode, route, isodow(service_date)))[(n + 1) // 2]
        AS spread,
    n >= 4 AND abs(riders - usual_riders) > greatest(5 * spread, usual_riders / 5) AS anomaly
FROM usual
