-- Bus run lines in the table's terms, with the first fault that keeps each from being stored.
SELECT report_date, seq, vehicle AS busid, route, start_time AS starttime, end_time AS endtime, CASE
    WHEN vehicle IS NULL THEN 'vehicle null_key'
    WHEN length(vehicle) > 10 THEN 'vehicle too_long'
    WHEN start_time IS NULL THEN 'start_time null_key' END AS fault
FROM runtime_feed
