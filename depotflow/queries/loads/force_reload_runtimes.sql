WITH winners AS (
    SELECT * EXCLUDE (report_date, seq, fault) FROM runtime_lines
    WHERE fault IS NULL AND report_date IN (SELECT day FROM report_days)
    QUALIFY row_number() OVER (PARTITION BY busid, starttime ORDER BY report_date, seq DESC) = 1)
SELECT * FROM winners
UNION ALL
SELECT * FROM stored_runtimes ANTI JOIN winners USING (busid, starttime)
