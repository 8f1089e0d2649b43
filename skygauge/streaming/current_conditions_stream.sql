SELECT
    city, province, local_time AS event_time, temperature, humidity, wind_speed,
    count(*) OVER place AS n_messages
FROM {{timed_messages}}
WINDOW place AS (PARTITION BY city, province)
QUALIFY row_number() OVER (
    place ORDER BY epoch_s DESC, appended_at DESC, partition_id DESC, msg_offset DESC
) = 1
