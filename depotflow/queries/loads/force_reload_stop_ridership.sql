WITH winners AS (
    SELECT * EXCLUDE (report_date, seq, fault) FROM ridership_lines
    WHERE fault IS NULL AND report_date IN (SELECT day FROM report_days)
    QUALIFY row_number() OVER (PARTITION BY vehicle, route, stop, counted_at ORDER BY report_date, seq DESC) = 1)
SELECT * FROM winners
UNION ALL
SELECT * FROM stored_stop_counts ANTI JOIN winners USING (vehicle, route, stop, counted_at)
