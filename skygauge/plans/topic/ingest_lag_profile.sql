WITH lags AS (
    SELECT
        date_trunc('minute', appended_at) AS minute_start,
        (epoch_us(appended_at) + 500) // 1000 - round(epoch_s * 1000)::BIGINT AS lag_ms
    FROM {{timed_messages}}
)
SELECT
    minute_start,
    count(*) AS n_messages,
    count(*) FILTER (lag_ms < 0) AS n_ahead,
    count(*) FILTER (lag_ms > 30000) AS n_over_30s,
    list(lag_ms ORDER BY lag_ms)[ceil(0.50 * count(*))::BIGINT] AS p50_ms,
    list(lag_ms ORDER BY lag_ms)[ceil(0.95 * count(*))::BIGINT] AS p95_ms,
    list(lag_ms ORDER BY lag_ms)[ceil(0.99 * count(*))::BIGINT] AS p99_ms,
    max(lag_ms) AS max_ms
FROM lags
GROUP BY minute_start
