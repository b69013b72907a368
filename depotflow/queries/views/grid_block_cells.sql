-- The cells beside the labels in the grid rows that count a block.
SELECT file_path, sheet_idx, row_idx, route, block_text, col_idx, kind, val, service_date
FROM grid_kept_cells JOIN grid_filled_labels USING (file_path, sheet_idx, row_idx)
WHERE place > 2 AND block_text <> 'Total'
