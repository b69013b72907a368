SELECT split_part(w.file_path, '/', 2) AS file_path, octet_length(file_bytes) AS size_bytes,
    sha256(file_bytes) AS sha256
FROM workbook_files w
WHERE regexp_full_match(w.file_path, 'dispatch/[^/]*\.xlsx')
QUALIFY row_number() OVER (PARTITION BY w.file_path ORDER BY delivery_id DESC) = 1
