SELECT * FROM (
    SELECT busid, service_date, count(*) AS runs, sum(epoch(until - since)) / 3600 AS signed_on_hours
    FROM run_days GROUP BY ALL)
JOIN (
    SELECT s.busid, s.service_date, sum(epoch(s.until - s.since)) / 3600 AS service_hours
    FROM bus_day_slices s SEMI JOIN run_days r ON r.busid = s.busid AND r.since <= s.since AND s.until <= r.until
    GROUP BY ALL) USING (busid, service_date)
