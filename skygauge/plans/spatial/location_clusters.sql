WITH RECURSIVE links AS MATERIALIZED (
    SELECT * FROM {{location_distances}} WHERE round(metres) <= 5000
), reachable AS (
    SELECT location_id, location_id AS source_id
    FROM links GROUP BY location_id HAVING location_id = min(other_id)
    UNION
    SELECT other_id, source_id FROM reachable JOIN links USING (location_id)
)
SELECT
    location_id,
    min(source_id) AS cluster_id,
    count(*) OVER (PARTITION BY min(source_id)) AS cluster_size
FROM reachable
GROUP BY location_id
