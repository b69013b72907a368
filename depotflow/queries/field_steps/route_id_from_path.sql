SELECT file_path, count(*) AS occurrences,
    try_cast(regexp_extract(file_path, '^(.*/)?HC(\d+) \d{1,2}\.\d{4}\.xlsx$', 2) AS BIGINT) AS read_as
FROM workbook_files
GROUP BY file_path
