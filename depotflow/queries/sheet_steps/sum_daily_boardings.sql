SELECT * FROM ferry_file_totals
