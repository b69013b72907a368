SELECT * EXCLUDE (fault) FROM arrival_lines
