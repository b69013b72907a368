SELECT * FROM ferry_totals
