SELECT
    city, province, local_time AS event_time, temperature,
    lag(temperature) OVER series AS previous_temp,
    lead(temperature) OVER series AS next_temp
FROM (SELECT DISTINCT city, province, epoch_s, local_time, temperature FROM {{temperatures}})
WINDOW series AS (PARTITION BY city, province ORDER BY epoch_s, temperature)
QUALIFY epoch_s - lag(epoch_s) OVER series <= 7200
    AND lead(epoch_s) OVER series - epoch_s <= 7200
    AND (
        (round(temperature - previous_temp, 6) > 8 AND round(temperature - next_temp, 6) > 8)
        OR (round(previous_temp - temperature, 6) > 8 AND round(next_temp - temperature, 6) > 8)
    )
