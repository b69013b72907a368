SELECT report_date AS day, row_number() OVER (ORDER BY report_date DESC)::INT AS load_order
FROM arrival_feed
GROUP BY report_date
