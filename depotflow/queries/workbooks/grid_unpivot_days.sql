SELECT * FROM grid_records
