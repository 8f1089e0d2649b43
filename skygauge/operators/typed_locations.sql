-- The gazetteer with its numbers read.
SELECT *, coalesce(abs(lat) <= 90 AND abs(lng) <= 180, false) AS is_usable
FROM (
    SELECT
        location_id, city, admin_name AS province,
        CASE WHEN isfinite(try_cast(lat AS DOUBLE)) THEN lat::DOUBLE END AS lat,
        CASE WHEN isfinite(try_cast(lng AS DOUBLE)) THEN lng::DOUBLE END AS lng,
        CASE WHEN regexp_full_match(population, ' *[0-9]{1,18} *')
            THEN population::BIGINT END AS population
    FROM locations
)
