-- The 15-second averages of the whole archive.
SELECT
    time_bucket(INTERVAL 15 SECOND, local_time) AS window_start,
    time_bucket(INTERVAL 15 SECOND, local_time) + INTERVAL 15 SECOND AS window_end,
    city, province,
    avg(temperature) AS avg_temp,
    avg(wind_speed) AS avg_wind_speed,
    local_date,
    count(*) AS n_obs
FROM {{timed_observations}}
GROUP BY ALL
