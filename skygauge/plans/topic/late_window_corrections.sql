SELECT
    window_start, window_end, city, province,
    avg(temperature) AS avg_temp,
    avg(wind_speed) AS avg_wind_speed,
    count(*) AS n_messages,
    count(*) FILTER (is_late) AS n_late
FROM {{delivered_messages}}
GROUP BY ALL
HAVING n_late > 0
