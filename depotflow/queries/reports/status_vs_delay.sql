SELECT route, status,
    CASE WHEN delay_s IS NULL THEN 'missing' WHEN delay_s < -60 THEN 'early' WHEN delay_s > 300 THEN 'late'
        ELSE 'on time' END AS measured_status,
    count(*) AS calls, min(delay_s) AS least_delay_s, max(delay_s) AS greatest_delay_s,
    status IS NOT DISTINCT FROM measured_status AS agrees
FROM timed_calls
GROUP BY route, status, measured_status
