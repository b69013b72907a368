SELECT * FROM grid_block_cells
