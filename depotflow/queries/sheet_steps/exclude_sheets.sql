SELECT file_path, sheet_idx, sheet_name, count(*) AS cells
FROM workbook_cells JOIN grid_sheets USING (file_path, sheet_idx, sheet_name)
WHERE NOT skipped
GROUP BY ALL
