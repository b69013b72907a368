SELECT * FROM dispatch_bus_rows
