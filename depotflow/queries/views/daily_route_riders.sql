-- Riders per bus or ferry route and day, from usable counts.
SELECT 'bus' AS mode, route, service_date, sum(riders)::BIGINT AS riders
FROM stored_block_riders WHERE riders >= 0 GROUP BY ALL
UNION ALL
SELECT 'ferry', route_id::VARCHAR, service_date, riders FROM stored_ferry_riders WHERE riders >= 0
