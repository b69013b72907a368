WITH winners AS (
    SELECT * EXCLUDE (report_date, seq, fault) FROM arrival_lines
    WHERE fault IS NULL AND report_date IN (SELECT day FROM report_days)
    QUALIFY row_number() OVER (
        PARTITION BY service_date, route, block_id, scheduled_arrival_time ORDER BY report_date, seq DESC) = 1)
SELECT * FROM winners
UNION ALL
SELECT * FROM stored_arrivals ANTI JOIN winners USING (service_date, route, block_id, scheduled_arrival_time)
