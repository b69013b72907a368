SELECT report_date, seq, start_time, start_time::DATE AS day FROM runtime_feed
