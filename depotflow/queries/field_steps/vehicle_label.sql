SELECT bus_text, count(*) AS occurrences,
    'Bus ' || regexp_extract_all(upper(bus_text), 'CC\d{4}\((\d{2})\)', 1)[1] AS read_as
FROM dispatch_bus_rows
GROUP BY bus_text
