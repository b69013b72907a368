WITH latest AS (
    SELECT * EXCLUDE (report_date, seq, fault) FROM arrival_lines WHERE fault IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY service_date, route, block_id, scheduled_arrival_time ORDER BY report_date DESC, seq DESC) = 1)
SELECT * FROM latest
UNION ALL
SELECT * FROM stored_arrivals ANTI JOIN latest USING (service_date, route, block_id, scheduled_arrival_time)
