WITH windy AS (
    SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY city, province ORDER BY epoch_s) AS gap_s
    FROM {{timed_messages}}
    WHERE wind_speed BETWEEN 29 AND 400
), numbered AS (
    SELECT
        *,
        count(*) FILTER (gap_s > 120) OVER (PARTITION BY city, province ORDER BY epoch_s) AS episode
    FROM windy
)
SELECT
    city, province,
    min(local_time) AS started_at,
    max(local_time) AS ended_at,
    count(*) AS n_messages,
    max(wind_speed) AS peak_wind_speed
FROM numbered
GROUP BY city, province, episode
