SELECT
    city, province,
    time_bucket(INTERVAL 30 MINUTE, window_start) AS bucket_start,
    count(*) AS n_windows,
    first(avg_temp ORDER BY window_start) AS first_temp,
    last(avg_temp ORDER BY window_start) AS last_temp,
    min(avg_temp) AS min_temp,
    first(window_start ORDER BY avg_temp, window_start) AS min_at,
    max(avg_temp) AS max_temp,
    first(window_start ORDER BY avg_temp DESC, window_start) AS max_at
FROM {{latest_revisions}}
WHERE isfinite(avg_temp)
GROUP BY ALL
