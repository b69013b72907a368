SELECT feed, report_date, count(*) AS rows_landed, count(DISTINCT seq) AS lines,
    count(DISTINCT seq) FILTER (own_day < report_date) AS late_lines,
    count(DISTINCT seq) FILTER (own_day > report_date) AS ahead_lines,
    count(DISTINCT seq) FILTER (own_day IS NULL) AS undated_lines,
    coalesce(max(report_date - own_day) FILTER (own_day < report_date), 0)::INT AS max_days_late
FROM (
    SELECT 'arrivals' AS feed, report_date, seq, service_date AS own_day FROM arrival_feed
    UNION ALL SELECT 'runtimes', report_date, seq, start_time::DATE FROM runtime_feed
    UNION ALL SELECT 'ridership', report_date, seq, counted_at::DATE FROM ridership_feed)
GROUP BY feed, report_date
