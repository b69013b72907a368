SELECT vehicle, route, stop, latitude, longitude, counted_at
FROM ridership_feed
WHERE vehicle IS NOT NULL AND counted_at IS NOT NULL
    AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
QUALIFY row_number() OVER (PARTITION BY vehicle ORDER BY counted_at DESC, report_date DESC, seq DESC) = 1
