WITH windows AS (
    SELECT *, window_start::DATE AS local_date FROM {{latest_revisions}}
), entries AS (
    SELECT *, 'hottest' AS category, avg_temp AS extreme_value, -avg_temp AS score
    FROM windows WHERE avg_temp BETWEEN -90 AND 60
    UNION ALL
    SELECT *, 'coldest', avg_temp, avg_temp FROM windows WHERE avg_temp BETWEEN -90 AND 60
    UNION ALL
    SELECT *, 'windiest', avg_wind_speed, -avg_wind_speed
    FROM windows WHERE avg_wind_speed BETWEEN 0 AND 400
), extremes AS (
    SELECT * FROM entries
    QUALIFY row_number() OVER (
        PARTITION BY local_date, category, city, province ORDER BY score, window_start
    ) = 1
)
SELECT
    local_date, category, city, province,
    rank() OVER (PARTITION BY local_date, category ORDER BY score)::INTEGER AS place_rank,
    extreme_value,
    window_start AS reached_at
FROM extremes
QUALIFY place_rank <= 10
