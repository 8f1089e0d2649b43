WITH messages AS {{delivered_messages}}, deliveries AS (
    SELECT
        time_bucket(INTERVAL 10 MINUTE, appended_at) AS delivery_start,
        count(*) AS n_messages,
        count(*) FILTER (event_time IS NULL) AS n_skipped,
        max(max(event_time)) OVER (ORDER BY delivery_start) + INTERVAL 7 HOUR AS newest
    FROM {{decoded_messages}}
    GROUP BY delivery_start
)
SELECT
    d.delivery_start, n_messages, n_skipped,
    count(*) FILTER (is_late AND m.delivery_start = d.delivery_start) AS n_late,
    count(DISTINCT (window_start, city, province))
        FILTER (NOT is_late AND m.delivery_start = d.delivery_start) AS n_written,
    count(DISTINCT (window_start, city, province))
        FILTER (NOT is_late AND window_end > newest - INTERVAL 30 SECOND) AS n_open
FROM deliveries d
LEFT JOIN messages m ON m.delivery_start <= d.delivery_start
GROUP BY ALL
