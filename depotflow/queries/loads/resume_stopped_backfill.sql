SELECT report_date,
    CASE WHEN row_number() OVER (ORDER BY report_date DESC) <= ceil(count(*) OVER () / 2) THEN 1 ELSE 2 END AS run_no,
    count(DISTINCT seq) AS lines_read,
    count(DISTINCT seq) FILTER (fault IS NOT NULL) AS lines_rejected,
    (SELECT count(*) FROM ridership_winners w WHERE w.report_date = l.report_date) AS rows_kept
FROM ridership_lines l
GROUP BY report_date
