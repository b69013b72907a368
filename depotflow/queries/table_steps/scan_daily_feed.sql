SELECT * FROM runtime_feed WHERE report_date IN (SELECT day FROM missing_days WHERE feed = 'runtimes')
