SELECT sheet_name, count(*) AS occurrences,
    CASE WHEN regexp_full_match(sheet_name, '\d\d?\.\d\d?\.\d\d *')
        THEN try_strptime(trim(sheet_name), '%m.%d.%y')::DATE END AS read_as
FROM dispatch_sheets
GROUP BY sheet_name
