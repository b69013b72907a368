SELECT * FROM arrivals_after_load
