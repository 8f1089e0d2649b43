SELECT
    province,
    CASE WHEN epoch_s >= 946684800 AND epoch_s < 4102444800
        THEN (make_timestamp(floor(epoch_s)::BIGINT * 1000000) + INTERVAL 7 HOUR)::DATE
    END AS local_date,
    count(*) AS n_rows,
    count(*) - count(DISTINCT (city, temperature, humidity, wind_speed, epoch_s)) AS n_repeats,
    count(*) FILTER (city IS NULL OR city = '') AS n_no_city,
    count(*) FILTER (temperature IS NULL OR isnan(temperature)) AS temp_missing,
    count(*) FILTER (NOT isnan(temperature) AND temperature NOT BETWEEN -90 AND 60)
        AS temp_impossible,
    count(*) FILTER (humidity IS NULL) AS humidity_missing,
    count(*) FILTER (humidity NOT BETWEEN 0 AND 100) AS humidity_impossible,
    count(*) FILTER (wind_speed IS NULL OR isnan(wind_speed)) AS wind_missing,
    count(*) FILTER (NOT isnan(wind_speed) AND wind_speed NOT BETWEEN 0 AND 400) AS wind_impossible
FROM observations
GROUP BY ALL
