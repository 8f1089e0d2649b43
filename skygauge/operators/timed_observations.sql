-- The observations with a credible stamp, on the local clock.
SELECT
    *,
    make_timestamp(round(epoch_s * 1000000)::BIGINT) + INTERVAL 7 HOUR AS local_time,
    local_time::DATE AS local_date,
    date_trunc('hour', local_time) AS hour_start,
    hour(local_time)::INTEGER AS hour_of_day
FROM observations
WHERE isfinite(epoch_s) AND epoch_s >= 946684800 AND epoch_s < 4102444800
