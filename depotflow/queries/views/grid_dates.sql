-- The grid header cells that are real dates.
SELECT file_path, sheet_idx, col_idx, try_cast(left(val, 10) AS DATE) AS service_date
FROM workbook_cells
WHERE file_path LIKE 'grids/%' AND row_idx = 7 AND kind = 'datetime'
