-- Each grid row's route and block, with blanks filled from above.
SELECT file_path, sheet_idx, row_idx,
    last_value(route IGNORE NULLS) OVER above AS route, last_value(block_text IGNORE NULLS) OVER above AS block_text
FROM grid_labels
WINDOW above AS (PARTITION BY file_path, sheet_idx ORDER BY row_idx)
