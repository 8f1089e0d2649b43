SELECT
    batch_id,
    min(window_start) AS first_window,
    max(window_start) AS last_window,
    count(DISTINCT (window_start, city, province)) AS n_revisions,
    count(*) - n_revisions AS n_repeats,
    coalesce(batch_id - 1 - lag(batch_id) OVER (ORDER BY batch_id), 0) AS n_absent_before
FROM weather_stats
GROUP BY batch_id
