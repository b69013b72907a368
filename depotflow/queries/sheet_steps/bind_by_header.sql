SELECT * FROM ferry_rows
