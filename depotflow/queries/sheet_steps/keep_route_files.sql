SELECT delivery_id, file_path, delivered_at
FROM workbook_files
WHERE regexp_full_match(file_path, '(.*/)?HC\d+ \d{1,2}\.\d{4}\.xlsx')
