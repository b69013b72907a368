SELECT val, count(*) AS occurrences, try_cast(trunc(try_cast(val AS DOUBLE)) AS INT) AS read_as
FROM grid_block_cells
WHERE kind = 'number' AND service_date IS NOT NULL
GROUP BY val
