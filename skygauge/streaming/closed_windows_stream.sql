WITH messages AS {{delivered_messages}}
SELECT
    window_start, window_end, city, province,
    avg(temperature) AS avg_temp,
    avg(wind_speed) AS avg_wind_speed
FROM messages
WHERE NOT is_late AND window_end <= (SELECT max(local_time) - INTERVAL 30 SECOND FROM messages)
GROUP BY ALL
