-- Every grid sheet, and whether its name leaves it out.
SELECT DISTINCT file_path, sheet_idx, sheet_name, sheet_name ILIKE 'summary%' OR sheet_name ILIKE 'sheet%' AS skipped
FROM workbook_cells
WHERE file_path LIKE 'grids/%'
