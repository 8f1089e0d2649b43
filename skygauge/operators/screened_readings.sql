-- Every reading with its place, the time of its poll and the reason to reject it, if any.
SELECT
    r.poll_id, r.location_id, l.city, l.admin_name AS province,
    temperature, humidity, wind_speed, p.polled_at,
    CASE
        WHEN p.poll_id IS NULL THEN 'unknown_poll'
        WHEN p.status <> 'complete' THEN 'incomplete_poll'
        WHEN r.error_text IS NOT NULL THEN 'provider_error'
        WHEN l.location_id IS NULL THEN 'unknown_location'
        WHEN temperature IS NULL OR humidity IS NULL OR wind_speed IS NULL THEN 'missing_measure'
        WHEN trunc(humidity) NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_humidity'
    END AS reason
FROM readings r
LEFT JOIN {{judged_polls}} p ON p.poll_id = r.poll_id
LEFT JOIN locations l ON l.location_id = r.location_id
