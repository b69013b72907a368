SELECT * FROM ferry_trips
