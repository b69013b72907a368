SELECT * FROM grid_filled_labels WHERE block_text <> 'Total'
