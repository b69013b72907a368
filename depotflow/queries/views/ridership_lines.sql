-- Door count lines in the table's terms, with the first fault that keeps each from being stored.
SELECT report_date, seq, vehicle, route, stop,
    try_cast(latitude::VARCHAR AS DECIMAL(9, 6)) AS latitude,
    try_cast(longitude::VARCHAR AS DECIMAL(9, 6)) AS longitude,
    counted_at, entries AS boardings, exits AS alightings, CASE
    WHEN vehicle IS NULL THEN 'vehicle null_key'
    WHEN length(vehicle) > 15 THEN 'vehicle too_long'
    WHEN route IS NULL THEN 'route null_key'
    WHEN length(route) > 20 THEN 'route too_long'
    WHEN stop IS NULL THEN 'stop null_key'
    WHEN length(stop) > 70 THEN 'stop too_long'
    WHEN counted_at IS NULL THEN 'counted_at null_key' END AS fault
FROM ridership_feed
