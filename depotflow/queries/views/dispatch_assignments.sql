-- Staffed dispatch rows in the table's terms, with the reason why any cannot load.
SELECT *, CASE
    WHEN service_date IS NULL THEN 'bad_date'
    WHEN block IS NULL THEN 'bad_block'
    WHEN length(operator_name) > 50 THEN 'too_long' END AS reject_reason
FROM (
    SELECT file_path, sheet_idx, row_idx,
        'CC' || regexp_extract(bus_text, '\d{3,4}') AS bus,
        'Bus ' || nullif(regexp_extract(upper(bus_text), 'CC\d{4}\((\d{2})\)', 1), '') AS vehicle,
        nullif(regexp_extract(upper(block_text), 'ORANGE|PURPLE|BANNER|GREEN'), '') AS route,
        left(upper(block_text), 1)
            || nullif(regexp_extract(upper(block_text), '^[POBG][\pL\d_]* ?(\d)', 1), '') AS block,
        operator_text AS operator_name,
        CASE WHEN regexp_full_match(sheet_name, '\d\d?\.\d\d?\.\d\d *')
            THEN try_strptime(trim(sheet_name), '%m.%d.%y')::DATE END AS service_date,
        CASE WHEN contains(block_text, 'PM') THEN 'PM' ELSE 'AM' END AS time_of_day
    FROM dispatch_rows
    WHERE bus_kind = 'text' AND regexp_matches(bus_text, '\d{3}') AND operator_kind = 'text')
