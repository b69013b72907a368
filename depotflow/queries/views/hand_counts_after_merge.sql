-- The hand count table after an upsert of the exported grids.
WITH winners AS (
    SELECT service_date, route, block_number, riders FROM grid_records
    WHERE length(route) <= 10 AND block_number IS NOT NULL AND riders IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY service_date, route, block_number ORDER BY (file_path, sheet_idx, row_idx, col_idx) DESC) = 1)
SELECT * FROM winners
UNION ALL
SELECT * FROM stored_block_riders ANTI JOIN winners USING (service_date, route, block_number)
