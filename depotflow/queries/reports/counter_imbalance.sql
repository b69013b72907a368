SELECT *, (boardings - alightings) / nullif(boardings, 0) AS imbalance,
    10 * abs(boardings - alightings) > boardings AS suspect
FROM (
    SELECT vehicle, month_start, count(*) AS visits, count(*) FILTER (sound IS NOT TRUE) AS bad_visits,
        coalesce(sum(ons) FILTER (sound), 0)::BIGINT AS boardings,
        coalesce(sum(offs) FILTER (sound), 0)::BIGINT AS alightings
    FROM (SELECT *, boardings >= 0 AND alightings >= 0 AS sound FROM door_counts)
    GROUP BY ALL)
