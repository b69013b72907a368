SELECT route, date_trunc('hour', counted_at) AS hour_start, count(*) AS visits,
    sum(greatest(boardings, 0))::BIGINT AS boardings, sum(greatest(alightings, 0))::BIGINT AS alightings
FROM (
    SELECT * FROM ridership_lines WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle, route, stop, counted_at ORDER BY report_date DESC, seq DESC) = 1)
GROUP BY ALL
