-- Each stop's lower median of both coordinates.
SELECT stop, count(*) AS fixes, list(latitude ORDER BY latitude)[(count(*) + 1) // 2] AS latitude,
    list(longitude ORDER BY longitude)[(count(*) + 1) // 2] AS longitude
FROM door_counts
WHERE valid_fix
GROUP BY stop
