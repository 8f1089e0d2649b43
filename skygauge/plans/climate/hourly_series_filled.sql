WITH hourly AS (
    SELECT city, province, hour_start, count(*) AS n_obs, avg(temperature) AS temperature
    FROM {{temperatures}} GROUP BY ALL
), bridged AS (
    SELECT
        *,
        date_sub('hour', hour_start, lead(hour_start) OVER series) AS to_next,
        lead(temperature) OVER series AS next_temp
    FROM hourly
    WINDOW series AS (PARTITION BY city, province ORDER BY hour_start)
    QUALIFY to_next BETWEEN 2 AND 7
)
SELECT *, false AS is_filled FROM hourly
UNION ALL
SELECT
    city, province, hour_start + to_hours(step), 0,
    temperature + (next_temp - temperature) * step / to_next, true
FROM (SELECT *, unnest(range(1, to_next)) AS step FROM bridged)
