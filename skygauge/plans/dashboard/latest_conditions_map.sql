WITH newest AS (
    SELECT *, max(window_start) OVER () AS now FROM {{latest_revisions}}
    QUALIFY row_number() OVER (PARTITION BY city, province ORDER BY window_start DESC) = 1
)
SELECT
    city, province, window_start, avg_temp, avg_wind_speed,
    date_sub('second', window_start, now) AS age_s,
    lat, lng
FROM newest LEFT JOIN {{sites}} USING (city, province)
