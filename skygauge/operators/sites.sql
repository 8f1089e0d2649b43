-- The usable location with the lowest id of each fully named place.
SELECT * FROM {{typed_locations}}
WHERE is_usable AND city IS NOT NULL AND province IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, province ORDER BY location_id) = 1
