SELECT
    window_start, city, province,
    count(*) OVER frame AS n_windows,
    avg(avg_temp) FILTER (avg_temp BETWEEN -90 AND 60) OVER frame AS moving_temp,
    max(avg_wind_speed) FILTER (avg_wind_speed BETWEEN 0 AND 400) OVER frame AS peak_wind_speed
FROM {{latest_revisions}}
WINDOW frame AS (
    PARTITION BY city, province ORDER BY epoch_us(window_start)
    RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW
)
