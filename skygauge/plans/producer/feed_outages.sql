WITH numbered AS (
    SELECT
        *,
        row_number() OVER feed AS turn,
        count(*) FILTER (status = 'complete') OVER feed AS n_complete,
        lead(polled_at) OVER feed AS next_at
    FROM {{judged_polls}}
    WINDOW feed AS (PARTITION BY feed_id ORDER BY polled_at, poll_id)
)
SELECT
    feed_id,
    arg_min(poll_id, turn) AS first_poll_id,
    min(polled_at) AS started_at,
    count(*) AS n_polls,
    count(error_text) AS n_errors,
    last(next_at ORDER BY turn) AS recovered_at
FROM numbered
WHERE status <> 'complete'
GROUP BY feed_id, n_complete
