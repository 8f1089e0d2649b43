WITH delays AS (
    SELECT unnest([0, 15, 30, 60, 120, 300, 600, 1800]) AS delay_s
), messages AS (
    SELECT
        *,
        max(local_time) OVER (
            ORDER BY date_trunc('second', appended_at)
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
        ) AS horizon
    FROM {{timed_messages}}
), tallies AS (
    SELECT
        delay_s,
        count(*) AS n,
        count(*) FILTER (window_end <= horizon - to_seconds(delay_s)) AS late
    FROM messages, delays
    GROUP BY delay_s, window_start, city, province
)
SELECT
    delay_s,
    coalesce(sum(n), 0)::BIGINT AS n_messages,
    coalesce(sum(late), 0)::BIGINT AS n_late,
    count(*) FILTER (late > 0) AS n_groups_hit,
    count(*) FILTER (late = n) AS n_groups_lost
FROM delays LEFT JOIN tallies USING (delay_s)
GROUP BY delay_s
