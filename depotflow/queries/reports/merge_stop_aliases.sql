WITH RECURSIVE linked AS (
    SELECT a.stop AS a, b.stop AS b
    FROM median_positions a JOIN median_positions b ON abs(a.latitude - b.latitude) < 0.001
    WHERE sin(radians(a.latitude - b.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ** 2
        <= sin(30 / 6371000 / 2) ** 2),
reach(stop, other) AS (
    SELECT stop, stop FROM median_positions
    UNION SELECT stop, b FROM reach JOIN linked ON a = other)
SELECT s.stop, s.fixes, first(o.stop ORDER BY o.fixes DESC, o.stop) AS place_name, count(*) AS place_stops
FROM median_positions s JOIN reach USING (stop) JOIN median_positions o ON o.stop = other
GROUP BY ALL
