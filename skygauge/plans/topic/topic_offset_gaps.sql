SELECT
    partition_id,
    lag(msg_offset) OVER by_offset + 1 AS first_missing,
    msg_offset - 1 AS last_missing,
    msg_offset - 1 - lag(msg_offset) OVER by_offset AS n_missing,
    lag(appended_at) OVER by_offset AS before_at,
    appended_at AS after_at
FROM weather_messages
WINDOW by_offset AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY n_missing > 0
