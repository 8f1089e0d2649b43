WITH intervals AS (
    SELECT
        *,
        (polled_ms - lag(polled_ms) OVER (PARTITION BY feed_id ORDER BY polled_at)) / 1000
            AS interval_s
    FROM (SELECT *, round(epoch_us(polled_at) / 1000) AS polled_ms FROM polls)
)
SELECT
    feed_id,
    count(*) AS n_polls,
    max(polled_at) AS last_polled_at,
    avg(interval_s) FILTER (interval_s <= 60) AS usual_interval_s,
    max(interval_s) AS longest_interval_s,
    count(*) FILTER (interval_s > 60) AS n_pauses
FROM intervals
GROUP BY feed_id
