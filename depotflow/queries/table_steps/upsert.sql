SELECT * FROM ferry_riders_after_upsert
