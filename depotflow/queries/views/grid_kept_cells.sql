-- The body cells in the kept columns of the sheets that hold counts.
SELECT file_path, sheet_idx, row_idx, col_idx, kind, val, place, service_date
FROM grid_body JOIN grid_columns USING (file_path, sheet_idx, col_idx) JOIN grid_sheets USING (file_path, sheet_idx)
WHERE NOT skipped
