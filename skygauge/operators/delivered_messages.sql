-- The timed messages with the watermark that the earlier deliveries left behind.
SELECT *, coalesce(window_end <= watermark, false) AS is_late
FROM (
    SELECT
        *,
        date_trunc('millisecond', max(local_time) OVER (
            ORDER BY delivery_start
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
        )) - INTERVAL 30 SECOND AS watermark
    FROM {{timed_messages}}
)
