SELECT file_path, sheet_idx, col_idx, service_date, count(kind)::INT AS body_cells,
    (count(*) FILTER (kind = 'number'))::INT AS number_cells
FROM grid_dates JOIN grid_sheets USING (file_path, sheet_idx) LEFT JOIN grid_body USING (file_path, sheet_idx, col_idx)
WHERE NOT skipped
GROUP BY ALL
HAVING body_cells < 4
