WITH slots AS (
    SELECT
        feed_id, is_usable,
        if(is_usable, (lat, lng), NULL) AS coordinate,
        count(DISTINCT feed_id) OVER (PARTITION BY lat, lng) > 1 AS is_shared
    FROM feed_locations LEFT JOIN {{typed_locations}} USING (location_id)
)
SELECT
    feed_id,
    count(*) AS n_slots,
    count(*) FILTER (is_usable IS NULL) AS n_unknown,
    count(*) FILTER (NOT is_usable) AS n_bad_coordinates,
    count(coordinate) - count(DISTINCT coordinate) AS n_repeats,
    count(DISTINCT coordinate) FILTER (is_shared) AS n_shared,
    count(DISTINCT coordinate) FILTER (NOT is_shared) AS n_exclusive
FROM slots
GROUP BY feed_id
