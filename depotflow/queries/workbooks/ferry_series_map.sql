SELECT route_id, map(list(service_date ORDER BY service_date), list(riders ORDER BY service_date)) AS riders_by_day,
    count(*)::INT AS days, sum(riders)::BIGINT AS total_riders
FROM ferry_totals
GROUP BY route_id
