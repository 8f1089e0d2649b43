-- Every poll with its counts and status.
SELECT
    *,
    CASE
        WHEN error_text IS NOT NULL THEN 'failed'
        WHEN n_received = 0 THEN 'empty'
        WHEN n_received <> n_expected THEN 'mismatch'
        ELSE 'complete'
    END AS status
FROM (
    SELECT
        *,
        (SELECT count(*) FROM feed_locations f WHERE f.feed_id = p.feed_id) AS n_expected,
        (SELECT count(*) FROM readings r WHERE r.poll_id = p.poll_id) AS n_received
    FROM polls p
)
