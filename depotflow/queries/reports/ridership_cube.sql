SELECT route, isodow(counted_at)::INT AS day_of_week, hour(counted_at)::INT AS hour_of_day,
    sum(ons)::BIGINT AS boardings, sum(offs)::BIGINT AS alightings, count(DISTINCT service_date) AS days,
    sum(ons) / count(DISTINCT service_date) AS boardings_per_day
FROM door_counts
GROUP BY CUBE (route, day_of_week, hour_of_day)
HAVING count(*) > 0
