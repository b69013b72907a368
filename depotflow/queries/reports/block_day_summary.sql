WITH duties AS (
    SELECT service_date, route, block_id, count(*) AS scheduled, count(*) FILTER (status = 'on time') AS on_time,
        count(DISTINCT vehicle) AS buses, try_cast(regexp_replace(block_id, '\D', '', 'g') AS BIGINT) AS block_number,
        list(DISTINCT vehicle) AS vehicles
    FROM timed_calls GROUP BY service_date, route, block_id)
SELECT d.* EXCLUDE (vehicles), riders, (
    SELECT count(DISTINCT operator_name) FROM stored_operators o
    WHERE o.service_date = d.service_date AND o.block = replace(d.block_id, '_', '')
        AND list_contains(d.vehicles, o.bus)
) AS drivers
FROM duties d LEFT JOIN stored_block_riders USING (service_date, route, block_number)
