SELECT * FROM ferry_rows_read
