SELECT route, month_start, row_number() OVER (route_month ORDER BY sum(ons) DESC, stop)::INT AS stop_rank, stop,
    sum(ons)::BIGINT AS boardings, sum(ons) / nullif(sum(sum(ons)) OVER route_month, 0) AS share
FROM door_counts
GROUP BY route, month_start, stop
WINDOW route_month AS (PARTITION BY route, month_start)
QUALIFY stop_rank <= 5
