WITH pairs AS (
    SELECT route, service_date, on_board, radians(latitude) AS lat, radians(longitude) AS lon,
        lead(radians(latitude)) OVER bus_day AS next_lat, lead(radians(longitude)) OVER bus_day AS next_lon
    FROM bus_loads
    WINDOW bus_day AS (PARTITION BY vehicle, service_date ORDER BY counted_at, route, stop)
    QUALIFY valid_fix AND lead(valid_fix) OVER bus_day AND lead(route) OVER bus_day = route
        AND lead(counted_at) OVER bus_day <= counted_at + INTERVAL 1800 SECOND)
SELECT route, service_date, count(*) AS legs, sum(km) AS vehicle_km, sum(km * on_board) AS passenger_km
FROM (
    SELECT *, 2 * 6371 * asin(least(1, sqrt(
        sin((next_lat - lat) / 2) ** 2 + cos(lat) * cos(next_lat) * sin((next_lon - lon) / 2) ** 2))) AS km
    FROM pairs)
GROUP BY ALL
