SELECT * EXCLUDE (fault) FROM runtime_lines
