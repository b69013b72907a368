SELECT DISTINCT c.report_date AS count_report_date, c.seq AS count_seq, r.report_date AS run_report_date,
    r.seq AS run_seq, c.vehicle, c.counted_at, c.entries, c.route = r.route AS same_route
FROM ridership_feed c
JOIN runtime_feed r ON r.vehicle = c.vehicle AND r.start_time <= c.counted_at AND c.counted_at < r.end_time
WHERE r.end_time <= r.start_time + INTERVAL 24 HOUR
