SELECT * EXCLUDE (fault) FROM ridership_lines
