SELECT * EXCLUDE (fault) FROM runtime_lines WHERE fault IS NULL
QUALIFY row_number() OVER (PARTITION BY busid, starttime ORDER BY report_date, seq DESC) = 1
