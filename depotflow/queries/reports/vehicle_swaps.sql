WITH numbered AS (
    SELECT *, row_number() OVER duty::INT AS call_no, scheduled_s - lag(scheduled_s) OVER duty > 3600 AS after_break
    FROM timed_calls WINDOW duty AS (PARTITION BY service_date, route, block_id ORDER BY scheduled_s)),
spells AS (
    SELECT *, max(call_no) FILTER (after_break) OVER duty AS spell_start
    FROM numbered WINDOW duty AS (PARTITION BY service_date, route, block_id ORDER BY scheduled_s))
SELECT service_date, route, block_id, scheduled_arrival_time, stop, lag(vehicle) OVER spell AS from_vehicle,
    vehicle AS to_vehicle, call_no - lag(call_no) OVER spell - 1 AS calls_between,
    scheduled_s + delay_s - lag(scheduled_s + delay_s) OVER spell AS gap_s
FROM spells
WHERE vehicle IS NOT NULL AND delay_s IS NOT NULL
WINDOW spell AS (PARTITION BY service_date, route, block_id, spell_start ORDER BY scheduled_s)
QUALIFY from_vehicle <> to_vehicle
