WITH windows AS {{latest_revisions}}
SELECT
    date_trunc('hour', window_start) AS period_start,
    city, province,
    'hour' AS resolution,
    count(*) AS n_windows,
    avg(avg_temp) FILTER (isfinite(avg_temp)) AS avg_temp,
    avg(avg_wind_speed) FILTER (isfinite(avg_wind_speed)) AS avg_wind_speed
FROM windows
WHERE window_start < TIMESTAMP '2024-02-25 12:00:00'
GROUP BY period_start, city, province
UNION ALL
SELECT window_start, city, province, 'window', 1, avg_temp, avg_wind_speed
FROM windows
WHERE window_start >= TIMESTAMP '2024-02-25 12:00:00'
