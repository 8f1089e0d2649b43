WITH sited AS (
    SELECT *, avg(temperature) OVER (PARTITION BY location_id, hour_of_day) AS normal
    FROM {{temperatures}} JOIN {{sites}} USING (city, province)
), hourly AS (
    SELECT location_id, hour_start, avg(temperature) AS avg_temp, min(normal) AS normal_temp
    FROM sited GROUP BY ALL
)
SELECT
    own.location_id, own.hour_start,
    count(*) AS n_neighbours,
    own.avg_temp, own.normal_temp,
    own.normal_temp + median(other.avg_temp - other.normal_temp) AS expected_temp
FROM hourly own
JOIN {{location_distances}} d ON d.location_id = own.location_id
JOIN hourly other ON other.location_id = d.other_id AND other.hour_start = own.hour_start
WHERE d.other_id <> d.location_id AND metres <= 25000
GROUP BY own.location_id, own.hour_start, own.avg_temp, own.normal_temp
HAVING n_neighbours >= 3 AND round(abs(own.avg_temp - expected_temp), 6) > 3
