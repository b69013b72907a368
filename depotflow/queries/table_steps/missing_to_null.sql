SELECT report_date, seq,
    nullif(nullif(actualarrivaltime, 'NaT'), 'NaN') AS actualarrivaltime,
    nullif(nullif(actualdeparturetime, 'NaT'), 'NaN') AS actualdeparturetime,
    nullif(nullif(vehicle, 'NaT'), 'NaN') AS vehicle
FROM arrival_feed
