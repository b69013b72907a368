WITH worked AS (
    SELECT driver, service_date, count(DISTINCT time_of_day) AS shifts,
        bool_or(time_of_day = 'AM') AND bool_or(time_of_day = 'PM') AS double_day,
        service_date - row_number() OVER (PARTITION BY driver ORDER BY service_date)::INT AS streak
    FROM named_operators GROUP BY driver, service_date)
SELECT driver, count(*) AS days_worked, sum(shifts)::BIGINT AS shifts, count(*) FILTER (double_day) AS double_days,
    max(streak_days)::INT AS longest_streak, first(service_date ORDER BY streak_days DESC, service_date) AS streak_start
FROM (SELECT *, count(*) OVER (PARTITION BY driver, streak) AS streak_days FROM worked)
GROUP BY driver
