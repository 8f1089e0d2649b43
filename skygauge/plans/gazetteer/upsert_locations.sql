WITH winners AS (
    SELECT *, admin_name AS province FROM {{list_entries}}
    WHERE city IS NOT NULL AND admin_name IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180
    QUALIFY row_number() OVER (
        PARTITION BY city, admin_name ORDER BY issued_at DESC, file_id DESC, slot DESC
    ) = 1
)
SELECT
    city, province,
    if(w.file_id IS NULL, s.lat, w.lat) AS lat,
    if(w.file_id IS NULL, s.lng, w.lng) AS lng,
    if(w.file_id IS NULL, s.population, w.population) AS population,
    w.file_id,
    CASE
        WHEN s.location_id IS NULL THEN 'inserted'
        WHEN w.file_id IS NULL THEN 'unchanged'
        WHEN s.lat <> w.lat OR s.lng <> w.lng OR s.population IS DISTINCT FROM w.population
            THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM {{sites}} s
FULL JOIN winners w USING (city, province)
