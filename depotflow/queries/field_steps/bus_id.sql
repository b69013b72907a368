SELECT bus_text, count(*) AS occurrences, 'CC' || regexp_extract(bus_text, '\d{3,4}') AS read_as
FROM dispatch_bus_rows
GROUP BY bus_text
