WITH records AS (
    SELECT local_date, city, province, temperature, wind_speed FROM {{timed_observations}}
    UNION ALL
    SELECT local_time::DATE, city, province, temperature, wind_speed FROM {{timed_messages}}
)
SELECT
    local_date, city, province,
    count(*) AS n_obs,
    min(temperature) FILTER (temperature BETWEEN -90 AND 60) AS min_temp,
    max(temperature) FILTER (temperature BETWEEN -90 AND 60) AS max_temp,
    avg(temperature) FILTER (temperature BETWEEN -90 AND 60) AS avg_temp,
    max(wind_speed) FILTER (wind_speed BETWEEN 0 AND 400) AS max_wind_speed
FROM records
GROUP BY ALL
