-- Each bus's day, cut at every sign-on and sign-off.
SELECT busid, service_date, t AS since, lead(t) OVER (PARTITION BY busid, service_date ORDER BY t) AS until
FROM (SELECT DISTINCT busid, service_date, unnest([since, until]) AS t FROM run_days)
