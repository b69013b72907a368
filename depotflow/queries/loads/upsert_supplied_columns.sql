SELECT vehicle, route, stop, s.latitude, s.longitude, counted_at, w.boardings, w.alightings
FROM ridership_winners w LEFT JOIN stored_stop_counts s USING (vehicle, route, stop, counted_at)
UNION ALL
SELECT * FROM stored_stop_counts ANTI JOIN ridership_winners USING (vehicle, route, stop, counted_at)
