SELECT
    delivery_start, window_start, window_end, city, province,
    sum(sum(temperature)) OVER so_far / sum(count(temperature)) OVER so_far AS avg_temp,
    sum(sum(wind_speed)) OVER so_far / sum(count(wind_speed)) OVER so_far AS avg_wind_speed
FROM {{delivered_messages}}
WHERE NOT is_late
GROUP BY delivery_start, window_start, window_end, city, province
WINDOW so_far AS (PARTITION BY window_start, city, province ORDER BY delivery_start)
