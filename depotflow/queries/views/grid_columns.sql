-- The grid columns that are full enough to keep, numbered from the left.
SELECT file_path, sheet_idx, col_idx, service_date,
    row_number() OVER (PARTITION BY file_path, sheet_idx ORDER BY col_idx) AS place
FROM grid_body LEFT JOIN grid_dates USING (file_path, sheet_idx, col_idx)
GROUP BY file_path, sheet_idx, col_idx, service_date
HAVING count(*) >= 4
