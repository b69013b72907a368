-- The route and block that are written on each grid row.
SELECT file_path, sheet_idx, row_idx, max(val) FILTER (place = 1) AS route, max(val) FILTER (place = 2) AS block_text
FROM grid_kept_cells
GROUP BY ALL
