SELECT date_text, count(*) AS occurrences, service_date AS read_as FROM ferry_trips GROUP BY ALL
