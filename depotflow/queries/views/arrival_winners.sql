-- The arrival line that a load of all reports keeps for each key.
SELECT * EXCLUDE (report_date, seq, fault) FROM arrival_lines WHERE fault IS NULL
QUALIFY row_number() OVER (
    PARTITION BY service_date, route, block_id, scheduled_arrival_time ORDER BY report_date, seq DESC) = 1
