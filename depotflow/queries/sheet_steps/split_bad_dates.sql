SELECT * EXCLUDE (service_date), 'bad_date' AS reason FROM ferry_trips WHERE service_date IS NULL
