SELECT route, service_date, manual_riders, counted_riders, counted_riders - manual_riders AS difference, CASE
    WHEN counted_riders IS NULL THEN 'manual_only'
    WHEN manual_riders IS NULL THEN 'counted_only'
    WHEN 10 * abs(difference) <= manual_riders THEN 'agree'
    ELSE 'differ' END AS verdict
FROM (SELECT route, service_date, sum(greatest(riders, 0))::BIGINT AS manual_riders
    FROM stored_block_riders GROUP BY ALL)
FULL JOIN (SELECT route, service_date, sum(ons)::BIGINT AS counted_riders FROM door_counts GROUP BY ALL)
    USING (route, service_date)
