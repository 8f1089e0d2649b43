WITH places AS (
    SELECT
        date_trunc('hour', window_start) AS hour_start,
        'place' AS area_level,
        city, province,
        1::BIGINT AS n_places,
        count(*) AS n_windows,
        avg(avg_temp) FILTER (avg_temp BETWEEN -90 AND 60) AS avg_temp,
        avg(avg_wind_speed) FILTER (avg_wind_speed BETWEEN 0 AND 400) AS avg_wind_speed
    FROM {{latest_revisions}}
    GROUP BY hour_start, city, province
)
SELECT * FROM places
UNION ALL
SELECT
    hour_start, 'province', NULL, province,
    count(*), sum(n_windows)::BIGINT, avg(avg_temp), avg(avg_wind_speed)
FROM places GROUP BY hour_start, province
UNION ALL
SELECT
    hour_start, 'all', NULL, NULL,
    count(*), sum(n_windows)::BIGINT, avg(avg_temp), avg(avg_wind_speed)
FROM places GROUP BY hour_start
