WITH covered AS (
    SELECT DISTINCT r.route, s.*
    FROM bus_day_slices s JOIN run_days r ON r.busid = s.busid AND r.since <= s.since AND s.until <= r.until
    WHERE r.route IS NOT NULL),
service AS (
    SELECT route, date_trunc('month', service_date)::DATE AS month_start, sum(epoch(until - since)) / 3600 AS h
    FROM covered GROUP BY ALL),
riders AS (SELECT route, month_start, sum(ons)::BIGINT AS b FROM door_counts GROUP BY ALL)
SELECT route, month_start, coalesce(h, 0) AS bus_hours, coalesce(b, 0) AS boardings, boardings / h AS boardings_per_hour
FROM service FULL JOIN riders USING (route, month_start)
