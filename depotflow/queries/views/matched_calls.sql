-- Observed calls, each with the nearest door count of its bus at its stop.
SELECT a.*, c.counted_at, c.boardings, c.alightings
FROM timed_calls a
LEFT JOIN stored_stop_counts c ON c.vehicle = a.vehicle AND c.route = a.route AND c.stop = a.stop
    AND c.counted_at BETWEEN arrived_at - INTERVAL 300 SECOND AND arrived_at + INTERVAL 300 SECOND
WHERE a.vehicle IS NOT NULL AND a.stop IS NOT NULL AND a.delay_s IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY service_date, a.route, block_id, scheduled_arrival_time
    ORDER BY abs(epoch(counted_at - arrived_at)), counted_at) = 1
