WITH normals AS (
    SELECT
        city, province, hour_of_day,
        avg(temperature) AS normal_temp,
        stddev_samp(temperature) AS sd_temp
    FROM {{temperatures}}
    GROUP BY city, province, hour_of_day
    HAVING count(*) >= 10 AND min(temperature) < max(temperature)
)
SELECT
    partition_id, msg_offset, m.city, m.province, local_time AS event_time,
    temperature, normal_temp, sd_temp,
    (temperature - normal_temp) / sd_temp AS z_score
FROM {{timed_messages}} m
JOIN normals n
    ON n.city IS NOT DISTINCT FROM m.city
    AND n.province IS NOT DISTINCT FROM m.province
    AND n.hour_of_day = hour(local_time)
WHERE isfinite(temperature) AND abs(z_score) > 3
