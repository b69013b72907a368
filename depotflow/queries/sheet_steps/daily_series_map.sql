SELECT route_id, service_date, riders FROM ferry_totals
