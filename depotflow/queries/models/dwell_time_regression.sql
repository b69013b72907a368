WITH visits AS (
    SELECT route, boardings AS x, alightings AS z, (epoch(actual_departure_time::TIME) - actual_s + 86400) % 86400 AS y
    FROM matched_calls WHERE y <= 600 AND x BETWEEN 0 AND 100 AND z BETWEEN 0 AND 100),
fits AS (
    SELECT route, var_pop(x) * var_pop(z) - covar_pop(x, z) ** 2 AS det,
        CASE WHEN det > 1e-9 THEN (covar_pop(x, y) * var_pop(z) - covar_pop(z, y) * covar_pop(x, z)) / det END
            AS per_on,
        CASE WHEN det > 1e-9 THEN (covar_pop(z, y) * var_pop(x) - covar_pop(x, y) * covar_pop(x, z)) / det END
            AS per_off,
        avg(y) - per_on * avg(x) - per_off * avg(z) AS base_s
    FROM visits GROUP BY route)
SELECT route, count(*) AS visits, base_s, per_on AS per_boarding_s, per_off AS per_alighting_s,
    sqrt(avg((y - base_s - per_on * x - per_off * z) ** 2)) AS rmse_s
FROM visits JOIN fits USING (route)
GROUP BY ALL
