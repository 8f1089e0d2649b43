SELECT
    city, province, hour_of_day,
    count(*) AS n_obs,
    count(DISTINCT local_date) AS n_days,
    avg(temperature) AS avg_temp,
    stddev_samp(temperature) AS sd_temp,
    median(temperature) AS median_temp
FROM {{temperatures}}
GROUP BY ALL
