SELECT * FROM dispatch_rows WHERE operator_kind = 'text'
