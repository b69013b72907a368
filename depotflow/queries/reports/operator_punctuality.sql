SELECT driver, date_trunc('month', c.service_date)::DATE AS month_start, count(*) AS arrivals,
    count(*) FILTER (status = 'early') AS early, count(*) FILTER (status = 'late') AS late,
    100 * count(*) FILTER (status = 'on time') / count(*) AS on_time_pct
FROM timed_calls c
JOIN (SELECT DISTINCT driver, bus, service_date, time_of_day FROM named_operators) o
    ON o.bus = c.vehicle AND o.service_date = c.service_date AND o.time_of_day = if(scheduled_s < 43200, 'AM', 'PM')
WHERE status IN ('on time', 'early', 'late')
GROUP BY ALL
