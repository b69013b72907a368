SELECT route_id, service_date, lost.file_path, lost.riders, kept.file_path AS kept_path, kept.riders AS kept_riders
FROM ferry_file_totals lost JOIN ferry_totals kept USING (route_id, service_date)
WHERE lost.file_path <> kept.file_path
