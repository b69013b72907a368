SELECT block_text, count(*) AS occurrences,
    regexp_extract_all(upper(block_text), 'ORANGE|PURPLE|BANNER|GREEN')[1] AS read_as
FROM dispatch_bus_rows
GROUP BY block_text
