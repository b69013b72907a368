SELECT count_kind, count_text, count(*) AS occurrences, boardings AS read_as
FROM ferry_rows_read JOIN ferry_trips USING (file_path, sheet_idx, row_idx)
GROUP BY ALL
