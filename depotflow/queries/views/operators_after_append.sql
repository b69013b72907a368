-- The operators table after an append of the new dispatch rows.
SELECT * FROM stored_operators
UNION ALL
SELECT bus, vehicle, route, block, operator_name, service_date, time_of_day
FROM dispatch_assignments ANTI JOIN stored_operators USING (bus, block, operator_name, service_date, time_of_day)
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY bus, block, operator_name, service_date, time_of_day ORDER BY file_path, sheet_idx, row_idx) = 1
