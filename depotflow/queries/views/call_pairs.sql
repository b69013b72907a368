-- Rides between neighbouring calls of a duty.
SELECT route, scheduled_s, stop AS from_stop, lead(stop) OVER duty AS to_stop,
    lead(scheduled_s) OVER duty - scheduled_s AS planned_s,
    (lead(actual_s) OVER duty - actual_s + 129600) % 86400 - 43200 AS observed_s
FROM timed_calls
WINDOW duty AS (PARTITION BY service_date, route, block_id ORDER BY scheduled_arrival_time)
QUALIFY from_stop IS NOT NULL AND to_stop IS NOT NULL AND planned_s <= 3600
