-- Arrival lines in the table's terms, with the first fault that keeps each from being stored.
SELECT *, CASE
    WHEN service_date IS NULL THEN 'service_date null_key'
    WHEN route IS NULL THEN 'route null_key'
    WHEN length(route) > 50 THEN 'route too_long'
    WHEN block_id IS NULL THEN 'blockid null_key'
    WHEN length(block_id) > 100 THEN 'blockid too_long'
    WHEN scheduled_arrival_time IS NULL THEN 'scheduledarrivaltime null_key'
    WHEN length(on_time_status) > 10 THEN 'ontimestatus too_long'
    WHEN length(vehicle) > 20 THEN 'vehicle too_long' END AS fault
FROM (
    SELECT report_date, seq, service_date, route, stop, blockid AS block_id,
        clocks[1] AS scheduled_arrival_time, clocks[2] AS actual_arrival_time,
        clocks[3] AS scheduled_departure_time, clocks[4] AS actual_departure_time,
        ontimestatus AS on_time_status, nullif(vehicle, 'NaN') AS vehicle
    FROM (
        SELECT *, [
            CASE WHEN regexp_full_match(t, '([01]?\d|2[0-3]):[0-5]\d:[0-5]\d') THEN lpad(t, 8, '0') END
            FOR t IN [scheduledarrivaltime, actualarrivaltime, scheduleddeparturetime, actualdeparturetime]
        ] AS clocks
        FROM arrival_feed))
