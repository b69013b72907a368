-- The ferry table after an upsert of the logs' totals.
WITH totals AS (SELECT route_id, service_date, try_cast(riders AS INT) AS total
    FROM ferry_totals WHERE total IS NOT NULL)
SELECT * FROM stored_ferry_riders ANTI JOIN totals USING (route_id, service_date)
UNION ALL
SELECT * FROM totals
