SELECT feed, day AS missing_date, row_number() OVER (PARTITION BY feed ORDER BY day DESC)::INT AS load_order
FROM missing_days
