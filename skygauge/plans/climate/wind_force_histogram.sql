WITH peaks AS (
    SELECT province, local_date, max(wind_speed) AS peak
    FROM {{timed_observations}}
    WHERE isfinite(wind_speed) AND wind_speed BETWEEN 0 AND 400
    GROUP BY city, province, local_date, hour_start
), forces AS (
    SELECT
        *,
        len([l FOR l IN [1, 6, 12, 20, 29, 39, 50, 62, 75, 89, 103, 118] IF peak >= l])::INTEGER
            AS wind_force
    FROM peaks
)
SELECT
    province, local_date, wind_force,
    count(*) AS n_place_hours,
    count(*) / sum(count(*)) OVER (PARTITION BY province, local_date) AS share
FROM forces
GROUP BY province, local_date, wind_force
