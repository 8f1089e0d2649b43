SELECT
    window_start, window_end, city, province,
    avg(temperature) AS avg_temp,
    avg(wind_speed) AS avg_wind_speed
FROM {{timed_messages}}
GROUP BY ALL
