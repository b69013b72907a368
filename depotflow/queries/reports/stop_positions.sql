SELECT stop, count(*) AS visits, count(DISTINCT route) AS routes, coalesce(m.fixes, 0) AS fixes,
    m.latitude, m.longitude,
    count(*) FILTER (valid_fix AND sin(radians(c.latitude - m.latitude) / 2) ** 2
        + cos(radians(c.latitude)) * cos(radians(m.latitude)) * sin(radians(c.longitude - m.longitude) / 2) ** 2
        > sin(100 / 6371000 / 2) ** 2) AS strays
FROM door_counts c LEFT JOIN median_positions m USING (stop)
GROUP BY ALL
