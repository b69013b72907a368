WITH seen AS (
    SELECT row_number() OVER () AS id, stop, route, epoch(arrived_at)::BIGINT AS t
    FROM timed_calls WHERE stop IS NOT NULL AND delay_s IS NOT NULL),
onward AS (SELECT *, unnest([t // 3600, t // 3600 - 1]) AS from_hour FROM seen)
SELECT stop, route, count(*) AS arrivals, count(wait) AS connected, avg(wait) AS mean_wait_s,
    max(wait)::INT AS max_wait_s
FROM (
    SELECT a.id, a.stop, a.route, min(b.t - a.t) AS wait
    FROM seen a LEFT JOIN onward b
        ON b.stop = a.stop AND b.from_hour = a.t // 3600 AND b.route <> a.route AND b.t - a.t BETWEEN 60 AND 3600
    GROUP BY ALL)
GROUP BY ALL
