-- The trips that the ferry load reads.
SELECT * FROM ferry_parsed_rows SEMI JOIN ferry_rows_read USING (file_path, sheet_idx, row_idx)
