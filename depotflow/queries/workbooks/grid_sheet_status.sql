SELECT * FROM grid_statuses
