WITH marked AS (
    SELECT *, counted_at > lag(counted_at) OVER (PARTITION BY vehicle ORDER BY counted_at) + INTERVAL 1800 SECOND AS gap
    FROM (SELECT DISTINCT vehicle, counted_at FROM ridership_feed WHERE vehicle IS NOT NULL AND counted_at IS NOT NULL))
SELECT vehicle, min(counted_at) AS session_start, max(counted_at) AS session_end, count(*) AS visits
FROM (SELECT *, count(*) FILTER (gap) OVER (PARTITION BY vehicle ORDER BY counted_at) AS session_no FROM marked)
GROUP BY vehicle, session_no
