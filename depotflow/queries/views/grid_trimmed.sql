-- The header and body cells of the sheets that hold counts.
SELECT c.*
FROM (SELECT *, 'body' AS zone FROM grid_body UNION ALL SELECT *, 'header' FROM workbook_cells WHERE row_idx = 7) c
JOIN grid_sheets USING (file_path, sheet_idx)
WHERE NOT skipped
