-- Door counts with the people on board afterwards, worked out count by count.
SELECT *,
    list_reduce(list(ons - offs) OVER bus_day, lambda aboard, change: greatest(aboard + change, 0), 0::BIGINT)
        AS on_board
FROM door_counts
WINDOW bus_day AS (PARTITION BY vehicle, service_date ORDER BY counted_at, route, stop)
