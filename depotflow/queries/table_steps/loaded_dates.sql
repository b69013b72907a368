SELECT DISTINCT counted_at::DATE AS day FROM stored_stop_counts
