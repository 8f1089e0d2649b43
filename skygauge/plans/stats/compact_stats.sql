SELECT
    *,
    count(DISTINCT batch_id) OVER same_key AS n_revisions,
    count(*) OVER same_key AS n_stored
FROM weather_stats
WINDOW same_key AS (PARTITION BY window_start, city, province)
QUALIFY row_number() OVER (same_key ORDER BY batch_id DESC) = 1
