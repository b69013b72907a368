SELECT * FROM operators_after_append
