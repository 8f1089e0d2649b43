SELECT
    local_time::DATE AS local_date,
    city, province,
    count(*) AS n_rows,
    count(temperature) AS n_temperatures,
    min(local_time) AS first_time,
    max(local_time) AS last_time
FROM {{timed_messages}}
GROUP BY ALL
