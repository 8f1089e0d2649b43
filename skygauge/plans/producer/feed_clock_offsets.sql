WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY poll_id) - 1 AS number FROM polls
), placed AS (
    SELECT
        feed_id, number // 64 AS peers, number % 64 AS place,
        epoch_us(polled_at) - min(epoch_us(polled_at)) OVER (PARTITION BY number // 64) AS stamp
    FROM numbered
), levelled AS (
    SELECT *, stamp - regr_slope(stamp, place) OVER (PARTITION BY peers) * place AS residual
    FROM placed
), compared AS (
    SELECT
        feed_id,
        CASE WHEN count(DISTINCT feed_id) OVER among > 1
            THEN residual - median(residual) OVER among END AS offset_us
    FROM levelled
    WINDOW among AS (PARTITION BY peers)
), feeds AS (
    SELECT feed_id, count(*) AS n_polls, avg(offset_us) / 1e6 AS offset_s FROM compared GROUP BY ALL
)
SELECT
    *,
    max(offset_s) OVER () - offset_s AS behind_leader_s,
    CASE
        WHEN offset_s IS NULL THEN 'unknown'
        WHEN offset_s - min(offset_s) OVER () >= 30 AND offset_s >= 15 THEN 'ahead'
        WHEN behind_leader_s >= 30 THEN if(offset_s <= -15, 'behind', 'overtaken')
        ELSE 'ok'
    END AS status
FROM feeds
