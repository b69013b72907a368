WITH RECURSIVE edges AS (
    SELECT from_stop, to_stop, min(planned_s) AS cost FROM call_pairs WHERE from_stop <> to_stop GROUP BY ALL),
best(stop, ride_s, links) USING KEY (stop) AS (
    (SELECT stop, 0::BIGINT, 0 FROM stored_arrivals WHERE stop IS NOT NULL
    GROUP BY stop ORDER BY count(*) DESC, stop LIMIT 1)
    UNION ALL
    (SELECT e.to_stop, b.ride_s + e.cost, b.links + 1
    FROM best b JOIN edges e ON e.from_stop = b.stop LEFT JOIN recurring.best known ON known.stop = e.to_stop
    WHERE known.stop IS NULL OR (b.ride_s + e.cost, b.links + 1) < (known.ride_s, known.links)
    QUALIFY row_number() OVER (PARTITION BY e.to_stop ORDER BY b.ride_s + e.cost, b.links) = 1))
SELECT * FROM best
