-- The total that counts for each ferry route and day.
SELECT route_id, service_date, riders, file_path FROM ferry_file_totals
QUALIFY row_number() OVER (PARTITION BY route_id, service_date ORDER BY file_path) = 1
