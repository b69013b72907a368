SELECT * FROM dispatch_sheets
