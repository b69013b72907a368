SELECT route, from_stop, to_stop, scheduled_s // 3600 AS hour_of_day, count(*) AS legs,
    avg(planned_s) AS mean_scheduled_s, avg(observed_s) AS mean_observed_s,
    list(observed_s ORDER BY observed_s)[(count(*) * 85 + 99) // 100] AS p85_observed_s
FROM call_pairs
WHERE observed_s IS NOT NULL
GROUP BY ALL
