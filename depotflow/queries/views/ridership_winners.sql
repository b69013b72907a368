-- The door count line that a load of all reports keeps for each key.
SELECT * EXCLUDE (fault) FROM ridership_lines WHERE fault IS NULL
QUALIFY row_number() OVER (PARTITION BY vehicle, route, stop, counted_at ORDER BY report_date, seq DESC) = 1
