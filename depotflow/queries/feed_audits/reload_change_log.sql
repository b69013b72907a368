SELECT service_date, route, block_id, scheduled_arrival_time, 'insert' AS change_type, NULL AS changed_columns
FROM arrival_winners ANTI JOIN stored_arrivals USING (service_date, route, block_id, scheduled_arrival_time)
UNION ALL
SELECT service_date, route, block_id, scheduled_arrival_time, 'stale', NULL
FROM stored_arrivals ANTI JOIN arrival_winners USING (service_date, route, block_id, scheduled_arrival_time)
WHERE service_date IN (SELECT report_date FROM arrival_feed)
UNION ALL
SELECT service_date, route, block_id, scheduled_arrival_time, 'update', concat_ws(',',
    CASE WHEN w.stop IS DISTINCT FROM s.stop THEN 'stop' END,
    CASE WHEN w.actual_arrival_time IS DISTINCT FROM s.actual_arrival_time THEN 'actual_arrival_time' END,
    CASE WHEN w.scheduled_departure_time IS DISTINCT FROM s.scheduled_departure_time
        THEN 'scheduled_departure_time' END,
    CASE WHEN w.actual_departure_time IS DISTINCT FROM s.actual_departure_time THEN 'actual_departure_time' END,
    CASE WHEN w.on_time_status IS DISTINCT FROM s.on_time_status THEN 'on_time_status' END,
    CASE WHEN w.vehicle IS DISTINCT FROM s.vehicle THEN 'vehicle' END) AS changed
FROM arrival_winners w JOIN stored_arrivals s USING (service_date, route, block_id, scheduled_arrival_time)
WHERE changed <> ''
