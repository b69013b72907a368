SELECT file_path, sheet_idx, min(row_idx) AS first_row_idx, count(*) AS trips, sum(boardings)::BIGINT AS riders
FROM ferry_parsed_rows ANTI JOIN ferry_rows_read USING (file_path, sheet_idx, row_idx)
WHERE service_date IS NOT NULL
GROUP BY ALL
