SELECT block_text, count(*) AS occurrences,
    try_cast(array_to_string(regexp_extract_all(block_text, '\d'), '') AS BIGINT) AS read_as
FROM grid_filled_labels
WHERE block_text <> 'Total'
GROUP BY block_text
