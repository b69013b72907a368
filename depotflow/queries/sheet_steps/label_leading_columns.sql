SELECT * FROM grid_labels
