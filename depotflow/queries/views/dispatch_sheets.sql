-- The dispatch sheets that are named like a day.
SELECT file_path, sheet_idx, sheet_name, count(*) AS cells
FROM workbook_cells
WHERE file_path LIKE 'dispatch/%' AND regexp_matches(sheet_name, '^\d{1,2}\.\d{1,2}\.\d{2,4}')
GROUP BY ALL
