WITH halves AS (
    SELECT busid AS bus, unnest(range(
        time_bucket(INTERVAL 12 HOUR, starttime),
        greatest(endtime, starttime + INTERVAL 1 MICROSECOND),
        INTERVAL 12 HOUR
    )) AS half
    FROM stored_runtimes),
ran AS (
    SELECT bus, half::DATE AS service_date, strftime(half, '%p') AS time_of_day, count(*) AS r
    FROM halves GROUP BY ALL),
sent AS (SELECT bus, service_date, time_of_day, count(*) AS a FROM stored_operators GROUP BY ALL)
SELECT bus, service_date, time_of_day, coalesce(a, 0) AS assignments, coalesce(r, 0) AS runs,
    CASE WHEN a IS NULL THEN 'no_dispatch' WHEN r IS NULL THEN 'no_run' ELSE 'matched' END AS verdict
FROM ran FULL JOIN sent USING (bus, service_date, time_of_day)
