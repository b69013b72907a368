SELECT * FROM grid_block_cells WHERE kind = 'number' AND service_date IS NOT NULL
