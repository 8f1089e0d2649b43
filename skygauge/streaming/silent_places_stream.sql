SELECT
    city, province, silent_from,
    lead(silent_from) OVER (PARTITION BY city, province ORDER BY silent_from) AS resumed_at,
    date_sub('second', silent_from, coalesce(resumed_at, max(silent_from) OVER ())) AS silence_s
FROM (
    SELECT DISTINCT city, province, date_trunc('second', local_time) AS silent_from
    FROM {{timed_messages}}
)
QUALIFY silence_s > 120
