WITH matched AS (
    SELECT
        coalesce(a.window_start, s.window_start)::DATE AS local_date,
        coalesce(a.city, s.city) AS city,
        coalesce(a.province, s.province) AS province,
        s.batch_id IS NOT NULL AS is_stored,
        a.n_obs IS NOT NULL AS is_archived,
        abs(a.avg_temp - s.avg_temp) AS gap,
        (a.avg_temp IS NULL) <> (s.avg_temp IS NULL)
            OR isnan(a.avg_temp) <> isnan(s.avg_temp)
            OR (gap > 0.000001 AND NOT isnan(gap)) AS differs
    FROM {{latest_revisions}} s
    FULL JOIN {{archive_windows}} a
        ON a.window_start = s.window_start
        AND a.city IS NOT DISTINCT FROM s.city
        AND a.province IS NOT DISTINCT FROM s.province
)
SELECT
    local_date, city, province,
    count(*) FILTER (is_stored AND is_archived) AS n_both,
    count(*) FILTER (NOT is_archived) AS n_stored_only,
    count(*) FILTER (NOT is_stored) AS n_archive_only,
    count(*) FILTER (is_stored AND is_archived AND differs) AS n_differing,
    max(gap) FILTER (differs AND isfinite(gap)) AS max_gap
FROM matched
GROUP BY ALL
