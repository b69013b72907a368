SELECT *, if(route IS NULL OR length(route) > 10, 'route', 'block_number') AS bad_column,
    if(length(route) > 10, 'too_long', 'null_key') AS reason
FROM grid_records
WHERE route IS NULL OR length(route) > 10 OR block_number IS NULL
