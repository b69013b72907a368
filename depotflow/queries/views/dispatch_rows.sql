-- The first three cells of each row of the dated dispatch sheets.
SELECT file_path, sheet_idx, row_idx, sheet_name,
    max(kind) FILTER (col_idx = 0) AS bus_kind, max(val) FILTER (col_idx = 0) AS bus_text,
    max(kind) FILTER (col_idx = 1) AS block_kind, max(val) FILTER (col_idx = 1) AS block_text,
    max(kind) FILTER (col_idx = 2) AS operator_kind, max(val) FILTER (col_idx = 2) AS operator_text
FROM workbook_cells
WHERE file_path LIKE 'dispatch/%' AND regexp_matches(sheet_name, '^\d{1,2}\.\d{1,2}\.\d{2,4}')
    AND row_idx > 0 AND col_idx <= 2
GROUP BY ALL
