WITH spellings AS (
    SELECT
        city, province,
        trim(regexp_replace(replace(lower(strip_accents(city)), 'đ', 'd'), '[\s\v]+', ' ', 'g'))
            AS folded_city,
        trim(regexp_replace(replace(lower(strip_accents(province)), 'đ', 'd'), '[\s\v]+', ' ', 'g'))
            AS folded_province,
        count(*) AS n_obs
    FROM observations
    WHERE city IS NOT NULL AND province IS NOT NULL
    GROUP BY city, province
)
SELECT
    *,
    first_value(city) OVER by_use AS preferred_city,
    first_value(province) OVER by_use AS preferred_province
FROM spellings
WINDOW by_use AS (PARTITION BY folded_city, folded_province ORDER BY n_obs DESC, city, province)
QUALIFY count(*) OVER (PARTITION BY folded_city, folded_province) > 1
