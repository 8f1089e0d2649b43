WITH felt AS (
    SELECT
        *,
        6.105 * humidity / 100 * exp(17.27 * temperature / (237.7 + temperature)) AS vapour,
        temperature + 0.33 * vapour - 0.7 * wind_speed / 3.6 - 4 AS apparent
    FROM {{temperatures}}
    WHERE humidity BETWEEN 0 AND 100 AND isfinite(wind_speed) AND wind_speed BETWEEN 0 AND 400
)
SELECT
    city, province, local_date,
    count(*) AS n_obs,
    avg(apparent) AS avg_feels_like,
    max(apparent) AS max_feels_like,
    count(DISTINCT hour_start) FILTER (apparent >= 38) AS n_hot_hours
FROM felt
GROUP BY ALL
