SELECT block_text, count(*) AS occurrences,
    left(upper(block_text), 1) || regexp_extract_all(upper(block_text), '^[POBG][\pL\d_]* ?(\d)', 1)[1] AS read_as
FROM dispatch_bus_rows
GROUP BY block_text
