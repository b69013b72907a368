SELECT service_date, buses_used, buses AS peak_buses, t AS peak_at
FROM (
    SELECT a.service_date, a.since AS t, count(DISTINCT b.busid) AS buses_used,
        count(DISTINCT b.busid) FILTER (b.since <= a.since AND a.since < b.until) AS buses
    FROM run_days a JOIN run_days b USING (service_date)
    GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY service_date ORDER BY buses DESC, t) = 1
