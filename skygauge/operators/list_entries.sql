-- The typed entries of every location file, or one row for a file without any.
WITH parsed AS (
    SELECT
        *,
        CASE WHEN try(json_type(file_text)) = 'ARRAY'
            THEN json_extract(file_text, '$[*]') END AS entries
    FROM location_files
), judged AS (
    SELECT
        *,
        CASE
            WHEN entries IS NULL THEN 'unreadable'
            WHEN len(entries) = 0 THEN 'empty'
            WHEN list_bool_and([json_type(e) IS NOT DISTINCT FROM 'OBJECT' FOR e IN entries])
                THEN 'ok'
            ELSE 'unreadable'
        END AS status
    FROM parsed
), listed AS (
    SELECT
        file_id, feed_id, issued_at, status,
        generate_subscripts(entries, 1) - 1 AS slot,
        unnest(entries) AS e
    FROM judged WHERE status = 'ok'
    UNION ALL
    SELECT file_id, feed_id, issued_at, status, -1, NULL FROM judged WHERE status <> 'ok'
)
SELECT
    file_id, feed_id, issued_at, slot::INTEGER AS slot, status,
    e ->> 'city' AS city,
    e ->> 'admin_name' AS admin_name,
    e ->> 'country' AS country,
    e ->> 'iso2' AS iso2,
    e ->> 'capital' AS capital,
    CASE WHEN isfinite(try_cast(e ->> 'lat' AS DOUBLE)) THEN (e ->> 'lat')::DOUBLE END AS lat,
    CASE WHEN isfinite(try_cast(e ->> 'lng' AS DOUBLE)) THEN (e ->> 'lng')::DOUBLE END AS lng,
    CASE WHEN regexp_full_match(e ->> 'population', ' *[0-9]{1,18} *')
        THEN (e ->> 'population')::BIGINT END AS population,
    CASE WHEN regexp_full_match(e ->> 'population_proper', ' *[0-9]{1,18} *')
        THEN (e ->> 'population_proper')::BIGINT END AS population_proper
FROM listed
