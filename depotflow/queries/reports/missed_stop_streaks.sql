SELECT service_date, route, block_id, min(scheduled_arrival_time) AS first_time,
    max(scheduled_arrival_time) AS last_time, count(*) AS missed_stops, seen.vehicle AS last_vehicle
FROM (
    SELECT *,
        max(CASE WHEN actual_arrival_time IS NOT NULL THEN {'due': scheduled_arrival_time, 'vehicle': vehicle} END)
        OVER (PARTITION BY service_date, route, block_id ORDER BY scheduled_arrival_time) AS seen
    FROM stored_arrivals)
WHERE actual_arrival_time IS NULL
GROUP BY service_date, route, block_id, seen
HAVING missed_stops >= 3
