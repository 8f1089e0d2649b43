WITH windows AS (
    SELECT province, window_start, avg(temperature) AS mean
    FROM {{timed_messages}}
    WHERE temperature BETWEEN -90 AND 60
    GROUP BY city, province, window_start
)
SELECT
    province,
    date_trunc('minute', window_start) AS minute_start,
    count(*) AS n_windows,
    avg(mean) AS avg_temp,
    min(mean) AS min_temp,
    max(mean) AS max_temp
FROM windows
GROUP BY ALL
