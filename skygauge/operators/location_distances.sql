-- Haversine distances between usable locations, complete up to 25 km.
WITH usable AS (SELECT * FROM {{typed_locations}} WHERE is_usable)
SELECT
    a.location_id,
    b.location_id AS other_id,
    2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)
    ))) AS metres
FROM usable a JOIN usable b ON abs(a.lat - b.lat) < 0.25
