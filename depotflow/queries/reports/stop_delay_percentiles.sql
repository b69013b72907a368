SELECT route, stop, len(delays) AS arrivals, list_avg(delays) AS mean_delay_s,
    delays[(arrivals * 50 + 99) // 100] AS p50_s, delays[(arrivals * 90 + 99) // 100] AS p90_s,
    delays[(arrivals * 99 + 99) // 100] AS p99_s
FROM (
    SELECT route, stop, list(delay_s ORDER BY delay_s) AS delays
    FROM timed_calls WHERE stop IS NOT NULL AND delay_s IS NOT NULL GROUP BY ALL)
