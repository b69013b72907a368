SELECT day FROM missing_days WHERE feed = 'runtimes'
