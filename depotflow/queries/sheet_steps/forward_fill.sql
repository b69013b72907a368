SELECT * FROM grid_filled_labels
