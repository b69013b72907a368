SELECT * FROM dispatch_assignments
