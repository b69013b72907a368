SELECT bus, block, operator_name, service_date, time_of_day, count(*) OVER same_key AS batch_rows,
    s.bus IS NOT NULL AS already_stored, file_path, sheet_idx, row_idx
FROM dispatch_assignments LEFT JOIN stored_operators s USING (bus, block, operator_name, service_date, time_of_day)
WHERE reject_reason IS NULL
WINDOW same_key AS (PARTITION BY bus, block, operator_name, service_date, time_of_day)
QUALIFY row_number() OVER (same_key ORDER BY file_path, sheet_idx, row_idx) = 1 AND (batch_rows > 1 OR already_stored)
