-- The grid cells between header and footer.
SELECT * FROM workbook_cells
WHERE file_path LIKE 'grids/%'
QUALIFY row_idx BETWEEN 8 AND max(row_idx) OVER (PARTITION BY file_path, sheet_idx) - 2
