SELECT block_text, count(*) AS occurrences, if(block_text LIKE '%PM%', 'PM', 'AM') AS read_as
FROM dispatch_bus_rows
GROUP BY block_text
