WITH errors AS (
    SELECT 'poll' AS scope, poll_id, error_text FROM polls
    UNION ALL
    SELECT 'reading', poll_id, error_text FROM readings
)
SELECT
    scope,
    regexp_replace(regexp_replace(
        regexp_replace(e.error_text, '(?is)<(!doctype|html).*', '<page>'),
        '(?i)((?:^|(?:status|code|error|http(?:/[0-9.]+)?)\W{1,3})[1-5][0-9]{2}\b)'
            || '|[0-9a-f]{8}[0-9a-f-]*|[0-9]+(?:\.[0-9]+)?',
        '\1#', 'g'
    ), '([0-9])#', '\1', 'g') AS error_kind,
    count(*) AS n_errors,
    count(DISTINCT feed_id) AS n_feeds,
    min(polled_at) AS first_seen,
    max(polled_at) AS last_seen
FROM errors e LEFT JOIN polls USING (poll_id)
WHERE e.error_text IS NOT NULL
GROUP BY ALL
