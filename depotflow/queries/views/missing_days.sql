-- The days of the loaded range that each feed's table lacks.
SELECT 'arrivals' AS feed, day FROM report_days WHERE day NOT IN (SELECT service_date FROM stored_arrivals)
UNION ALL
SELECT 'runtimes', day FROM report_days WHERE day NOT IN (SELECT starttime::DATE FROM stored_runtimes)
UNION ALL
SELECT 'ridership', day FROM report_days WHERE day NOT IN (SELECT counted_at::DATE FROM stored_stop_counts)
