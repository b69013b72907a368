SELECT DISTINCT feed, report_date, seq, split_part(fault, ' ', 1) AS bad_column, split_part(fault, ' ', 2) AS reason
FROM (
    SELECT 'arrivals' AS feed, report_date, seq, fault FROM arrival_lines
    UNION ALL SELECT 'runtimes', report_date, seq, fault FROM runtime_lines
    UNION ALL SELECT 'ridership', report_date, seq, fault FROM ridership_lines)
WHERE fault IS NOT NULL
