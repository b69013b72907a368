SELECT 'arrivals' AS feed, report_date, seq, vehicle, route, stop FROM arrival_feed
UNION ALL SELECT 'runtimes', report_date, seq, vehicle, route, NULL FROM runtime_feed
UNION ALL SELECT 'ridership', report_date, seq, vehicle, route, stop FROM ridership_feed
