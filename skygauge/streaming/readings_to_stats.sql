SELECT
    make_timestamp(epoch_s // 15 * 15 * 1000000) + INTERVAL 7 HOUR AS window_start,
    make_timestamp((epoch_s // 15 + 1) * 15 * 1000000) + INTERVAL 7 HOUR AS window_end,
    city, province,
    avg(temperature) AS avg_temp,
    avg(wind_speed) AS avg_wind_speed
FROM {{accepted_observations}}
WHERE epoch_s >= 946684800 AND epoch_s < 4102444800
GROUP BY ALL
