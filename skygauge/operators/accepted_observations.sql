-- The readings that are published, as their messages state them.
SELECT
    city, province,
    if(isfinite(temperature), round_even(temperature * 100, 0) / 100, temperature) AS temperature,
    trunc(humidity)::INTEGER AS humidity,
    if(isfinite(wind_speed), round_even(wind_speed * 100, 0) / 100, wind_speed) AS wind_speed,
    epoch(date_trunc('second', polled_at))::BIGINT AS epoch_s
FROM {{screened_readings}}
WHERE reason IS NULL
