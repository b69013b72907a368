-- Stored arrivals with their times in seconds, their delay and their instant.
SELECT *, service_date + to_seconds(scheduled_s + delay_s) AS arrived_at
FROM (
    SELECT *, epoch(scheduled_arrival_time::TIME)::INT AS scheduled_s,
        epoch(actual_arrival_time::TIME)::INT AS actual_s,
        (actual_s - scheduled_s + 129600) % 86400 - 43200 AS delay_s, lower(trim(on_time_status, ' ')) AS status
    FROM stored_arrivals)
