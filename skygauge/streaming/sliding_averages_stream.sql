SELECT
    date_trunc('minute', local_time) - to_minutes(back) AS window_start,
    date_trunc('minute', local_time) + to_minutes(5 - back) AS window_end,
    city, province,
    avg(temperature) AS avg_temp,
    avg(wind_speed) AS avg_wind_speed,
    count(*) AS n_messages
FROM (SELECT *, unnest(range(5)) AS back FROM {{timed_messages}})
GROUP BY 1, 2, 3, 4
