SELECT driver, service_date, time_of_day, count(DISTINCT bus) AS buses,
    array_to_string(list_sort(list(DISTINCT bus || ':' || block)), ',') AS assignments
FROM named_operators
GROUP BY ALL
HAVING buses > 1
