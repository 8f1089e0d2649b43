WITH entries AS (
    SELECT *, admin_name AS province FROM {{list_entries}}
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY file_id, city, admin_name ORDER BY slot) = 1
), editions AS (
    SELECT
        feed_id, file_id,
        lag(file_id) OVER (PARTITION BY feed_id ORDER BY issued_at, file_id) AS previous_file_id
    FROM (SELECT DISTINCT feed_id, issued_at, file_id FROM entries)
    QUALIFY previous_file_id IS NOT NULL
), newer AS (
    SELECT d.*, city, province, lat, lng FROM editions d JOIN entries e ON e.file_id = d.file_id
), older AS (
    SELECT d.*, city, province, lat, lng
    FROM editions d JOIN entries e ON e.file_id = d.previous_file_id
)
SELECT
    coalesce(n.feed_id, o.feed_id) AS feed_id,
    coalesce(n.file_id, o.file_id) AS file_id,
    coalesce(n.previous_file_id, o.previous_file_id) AS previous_file_id,
    coalesce(n.city, o.city) AS city,
    coalesce(n.province, o.province) AS province,
    CASE
        WHEN o.file_id IS NULL THEN 'added'
        WHEN n.file_id IS NULL THEN 'removed'
        WHEN n.lat IS DISTINCT FROM o.lat OR n.lng IS DISTINCT FROM o.lng THEN 'moved'
    END AS change_type
FROM newer n
FULL JOIN older o
    ON n.file_id = o.file_id
    AND n.city IS NOT DISTINCT FROM o.city
    AND n.province IS NOT DISTINCT FROM o.province
WHERE change_type IS NOT NULL
