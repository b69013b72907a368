SELECT * FROM stop_counts_after_load
