-- Whether each grid sheet is loaded, skipped, failed or cut off by a failure.
WITH counted AS (
    SELECT file_path, sheet_idx, sheet_name, skipped, count(place)::INT AS kept_columns,
        (count(service_date) FILTER (place > 2))::INT AS date_columns
    FROM grid_sheets LEFT JOIN grid_columns USING (file_path, sheet_idx)
    GROUP BY ALL)
SELECT * EXCLUDE (skipped), CASE
    WHEN skipped THEN 'skipped'
    WHEN EXISTS (
        SELECT 1 FROM counted e
        WHERE e.file_path = c.file_path AND e.sheet_idx < c.sheet_idx AND NOT e.skipped AND e.date_columns = 0)
        THEN 'not_read'
    WHEN date_columns = 0 THEN 'failed'
    ELSE 'loaded' END AS status
FROM counted c
