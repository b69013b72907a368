SELECT * FROM grid_trimmed
