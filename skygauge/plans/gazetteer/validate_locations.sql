SELECT
    location_id, city, province, lat, lng, population,
    CASE
        WHEN lat IS NULL OR abs(lat) > 90 THEN 'bad_lat'
        WHEN lng IS NULL OR abs(lng) > 180 THEN 'bad_lng'
    END AS reject_reason,
    CASE WHEN is_usable
        THEN min(location_id) OVER (PARTITION BY city, province, lat, lng) END AS same_as
FROM {{typed_locations}}
