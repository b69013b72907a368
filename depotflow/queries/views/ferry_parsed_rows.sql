-- Every ferry log row with its date and count read, wherever in its sheet it stands.
SELECT file_path, sheet_idx, row_idx, try_cast(regexp_extract(file_path, '\d+') AS BIGINT) AS route_id, date_text,
    CASE
        WHEN regexp_full_match(d, '\d{4}-\d\d-\d\d') THEN try_strptime(d, '%Y-%m-%d')
        WHEN regexp_full_match(d, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_strptime(d, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(d, '\d\d?\D\d\d?\D\d{4}') THEN try_strptime(d, ['%m/%d/%Y', '%m-%d-%Y', '%m.%d.%Y'])
        WHEN regexp_full_match(d, '\d\d?\D\d\d?\D\d\d')
            THEN try_strptime(d[:-3] || '20' || d[-2:], ['%m/%d/%Y', '%m-%d-%Y', '%m.%d.%Y'])
        WHEN regexp_full_match(d, '[A-Za-z]+ \d\d?, \d{4}') THEN try_strptime(d, ['%B %d, %Y', '%b %d, %Y'])
    END::DATE AS service_date,
    coalesce(CASE
        WHEN count_kind = 'number' THEN try_cast(trunc(try_cast(count_text AS DOUBLE)) AS INT)
        WHEN count_kind = 'text' AND regexp_full_match(count_text, ' *[+-]?\d+ *') THEN try_cast(count_text AS INT)
    END, 0) AS boardings
FROM (SELECT *, trim(date_text, ' ') AS d FROM ferry_rows)
