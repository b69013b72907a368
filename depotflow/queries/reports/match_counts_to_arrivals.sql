SELECT service_date, route, block_id, scheduled_arrival_time, vehicle, stop, delay_s, counted_at, boardings, alightings
FROM matched_calls
