-- The ferry log rows above their sheet's first blank date.
SELECT * FROM ferry_rows
QUALIFY count(date_text) OVER (PARTITION BY file_path, sheet_idx ORDER BY row_idx) = row_idx
