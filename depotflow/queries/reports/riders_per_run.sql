WITH owned AS (
    SELECT r.busid, r.starttime, ons, offs
    FROM door_counts c JOIN stored_runtimes r
        ON r.busid = c.vehicle AND r.starttime <= counted_at AND counted_at < r.endtime
    QUALIFY row_number() OVER (PARTITION BY vehicle, c.route, stop, counted_at ORDER BY r.starttime DESC) = 1)
SELECT busid, route, starttime, endtime, count(ons) AS visits, coalesce(sum(ons), 0)::BIGINT AS boardings,
    coalesce(sum(offs), 0)::BIGINT AS alightings
FROM stored_runtimes LEFT JOIN owned USING (busid, starttime)
GROUP BY ALL
