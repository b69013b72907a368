SELECT * FROM dispatch_rows
