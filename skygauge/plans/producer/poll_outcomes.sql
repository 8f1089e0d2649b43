SELECT
    p.poll_id, feed_id, status, n_expected, n_received,
    count(r.poll_id) FILTER (status = 'complete' AND reason IS NOT NULL) AS n_rejected,
    count(r.poll_id) FILTER (reason IS NULL) AS n_sent
FROM {{judged_polls}} p
LEFT JOIN {{screened_readings}} r ON r.poll_id = p.poll_id
GROUP BY ALL
