SELECT * FROM grid_trimmed SEMI JOIN grid_columns USING (file_path, sheet_idx, col_idx)
