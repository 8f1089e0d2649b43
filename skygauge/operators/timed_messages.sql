-- The messages with a credible stamp, their local time, window and ten-minute delivery.
SELECT
    *,
    event_time + INTERVAL 7 HOUR AS local_time,
    time_bucket(INTERVAL 15 SECOND, local_time) AS window_start,
    window_start + INTERVAL 15 SECOND AS window_end,
    time_bucket(INTERVAL 10 MINUTE, appended_at) AS delivery_start
FROM {{decoded_messages}}
WHERE event_time IS NOT NULL
