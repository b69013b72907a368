SELECT service_date, route, block_number, count(*) AS versions,
    first(riders ORDER BY file_path, sheet_idx, row_idx, col_idx) AS first_riders,
    last(riders ORDER BY file_path, sheet_idx, row_idx, col_idx) AS final_riders,
    max(file_path) AS final_path
FROM grid_records
WHERE route IS NOT NULL AND block_number IS NOT NULL AND riders IS NOT NULL
GROUP BY ALL
HAVING versions > 1
