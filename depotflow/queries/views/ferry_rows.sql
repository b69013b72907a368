-- The date and boardings cells of each ferry log row.
WITH cells AS (SELECT * FROM workbook_cells WHERE regexp_full_match(file_path, 'ferry/HC\d+ \d{1,2}\.\d{4}\.xlsx')),
headers AS (
    SELECT file_path, sheet_idx, min(col_idx) FILTER (val = 'Date') AS date_col,
        min(col_idx) FILTER (val = 'Boardings') AS count_col
    FROM cells WHERE row_idx = 0 GROUP BY ALL)
SELECT file_path, sheet_idx, row_idx,
    max(kind) FILTER (col_idx = date_col) AS date_kind, max(val) FILTER (col_idx = date_col) AS date_text,
    max(kind) FILTER (col_idx = count_col) AS count_kind, max(val) FILTER (col_idx = count_col) AS count_text
FROM cells JOIN headers USING (file_path, sheet_idx)
WHERE row_idx > 0 AND date_col IS NOT NULL AND col_idx IN (date_col, count_col)
GROUP BY ALL
