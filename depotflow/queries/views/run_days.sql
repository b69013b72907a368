-- Finished runs, cut at every midnight.
SELECT busid, route, midnight::DATE AS service_date, greatest(starttime, midnight) AS since,
    least(endtime, midnight + INTERVAL 1 DAY) AS until
FROM (
    SELECT *, unnest(range(starttime::DATE::TIMESTAMP, endtime, INTERVAL 1 DAY)) AS midnight
    FROM stored_runtimes WHERE endtime > starttime)
