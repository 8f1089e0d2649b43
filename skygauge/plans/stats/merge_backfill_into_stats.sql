SELECT
    coalesce(a.window_start, s.window_start) AS window_start,
    coalesce(a.window_end, s.window_end) AS window_end,
    coalesce(a.city, s.city) AS city,
    coalesce(a.province, s.province) AS province,
    if(a.n_obs IS NULL, s.avg_temp, a.avg_temp) AS avg_temp,
    if(a.n_obs IS NULL, s.avg_wind_speed, a.avg_wind_speed) AS avg_wind_speed,
    CASE
        WHEN a.n_obs IS NULL THEN 'kept'
        WHEN s.batch_id IS NULL THEN 'inserted'
        ELSE 'updated'
    END AS action
FROM {{latest_revisions}} s
FULL JOIN {{archive_windows}} a
    ON a.window_start = s.window_start
    AND a.city IS NOT DISTINCT FROM s.city
    AND a.province IS NOT DISTINCT FROM s.province
