WITH steps AS (
    SELECT
        *,
        floor(epoch_s) - lag(floor(epoch_s)) OVER (PARTITION BY city, province ORDER BY epoch_s)
            AS gap_s
    FROM {{timed_observations}}
), observed AS (
    SELECT
        city, province,
        count(*) AS n_obs,
        count(DISTINCT hour_start) AS n_hours,
        date_trunc('second', max(local_time)) AS last_seen,
        max(gap_s) FILTER (gap_s > 0)::BIGINT AS longest_gap_s
    FROM steps GROUP BY ALL
), listed AS (
    SELECT city, admin_name AS province, count(*) AS n_locations FROM locations GROUP BY ALL
)
SELECT
    coalesce(o.city, l.city) AS city,
    coalesce(o.province, l.province) AS province,
    CASE
        WHEN n_obs IS NULL THEN 'unobserved'
        WHEN n_locations IS NULL THEN 'unlisted'
        WHEN last_seen < max(last_seen) OVER () - INTERVAL 2 HOUR THEN 'silent'
        ELSE 'reporting'
    END AS status,
    coalesce(n_locations, 0) AS n_locations,
    coalesce(n_obs, 0) AS n_obs,
    coalesce(n_hours, 0) AS n_hours,
    last_seen, longest_gap_s
FROM observed o
FULL JOIN listed l
    ON o.city IS NOT DISTINCT FROM l.city AND o.province IS NOT DISTINCT FROM l.province
