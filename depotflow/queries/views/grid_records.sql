-- One record per count in a grid.
SELECT file_path, sheet_idx, row_idx, col_idx, service_date, route, block_text,
    try_cast(regexp_replace(block_text, '\D', '', 'g') AS BIGINT) AS block_number,
    try_cast(trunc(try_cast(val AS DOUBLE)) AS INT) AS riders
FROM grid_kept_cells JOIN grid_filled_labels USING (file_path, sheet_idx, row_idx)
WHERE place > 2 AND service_date IS NOT NULL AND kind = 'number' AND block_text <> 'Total'
