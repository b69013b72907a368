-- Stored door counts with their day and month, usable counts and whether their fix is valid.
SELECT *, counted_at::DATE AS service_date, date_trunc('month', counted_at)::DATE AS month_start,
    greatest(boardings, 0)::BIGINT AS ons, greatest(alightings, 0)::BIGINT AS offs,
    coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0), false) AS valid_fix
FROM stored_stop_counts
