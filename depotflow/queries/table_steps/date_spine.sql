SELECT day, count(service_date) AS arrivals
FROM report_days LEFT JOIN stored_arrivals ON service_date = day
GROUP BY day
