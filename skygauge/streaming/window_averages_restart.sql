WITH messages AS (
    SELECT
        *,
        appended_at < TIMESTAMP '2024-03-03 17:00:00' AS is_early,
        max(local_time) FILTER (is_early) OVER () - INTERVAL 30 SECOND AS watermark
    FROM {{timed_messages}}
)
SELECT
    window_start, window_end, city, province,
    avg(temperature) AS avg_temp,
    avg(wind_speed) AS avg_wind_speed,
    count(*) AS n_messages
FROM messages
WHERE is_early OR watermark IS NULL OR window_end > watermark
GROUP BY ALL
