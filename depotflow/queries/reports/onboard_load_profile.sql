SELECT vehicle, route, stop, counted_at, on_board,
    on_board - (lag(on_board, 1, 0) OVER bus_day + ons - offs) AS unexplained_exits
FROM bus_loads
WINDOW bus_day AS (PARTITION BY vehicle, service_date ORDER BY counted_at, route, stop)
