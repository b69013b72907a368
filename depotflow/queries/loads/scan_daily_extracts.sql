SELECT * FROM arrival_feed WHERE report_date IN (SELECT day FROM missing_days WHERE feed = 'arrivals')
