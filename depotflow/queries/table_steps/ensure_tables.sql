SELECT 'stored_block_riders' AS table_name, count(*) AS stored_rows FROM stored_block_riders
UNION ALL
SELECT unnest(['stored_arrivals', 'stored_runtimes', 'stored_stop_counts', 'stored_operators',
    'stored_ferry_riders']), 0
