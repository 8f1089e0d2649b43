-- Every topic record with the fields of its message. Of a repeated field, the last one counts.
WITH objects AS (
    SELECT
        *,
        try(decode(msg_value)) AS body,
        CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS doc,
        list_reverse(json_keys(doc)) AS names,
        list_reverse(json_extract(doc, '$.*')) AS members
    FROM weather_messages
), picked AS (
    SELECT
        partition_id, msg_offset, appended_at, msg_value, doc,
        ['BIGINT', 'UBIGINT', 'DOUBLE'] AS numbers,
        ['NaN', 'Infinity', '+Infinity', '-Infinity', '+INF', '-INF'] AS specials,
        members[list_position(names, 'city')] AS c,
        members[list_position(names, 'province')] AS p,
        members[list_position(names, 'temperature')] AS t,
        members[list_position(names, 'humidity')] AS h,
        members[list_position(names, 'wind_speed')] AS w,
        members[list_position(names, 'timestamp')] AS s
    FROM objects
)
SELECT
    partition_id, msg_offset, appended_at, msg_value, doc,
    CASE WHEN json_type(c) = 'VARCHAR' OR json_type(c) IN numbers THEN c ->> '$' END AS city,
    CASE WHEN json_type(p) = 'VARCHAR' OR json_type(p) IN numbers THEN p ->> '$' END AS province,
    CASE WHEN json_type(t) IN numbers OR (t ->> '$') IN specials
        THEN (t ->> '$')::DOUBLE END AS temperature,
    CASE WHEN json_type(h) LIKE '%BIGINT' THEN try_cast(h ->> '$' AS INTEGER) END AS humidity,
    CASE WHEN json_type(w) IN numbers OR (w ->> '$') IN specials
        THEN (w ->> '$')::DOUBLE END AS wind_speed,
    CASE WHEN json_type(s) IN numbers OR (s ->> '$') IN specials
        THEN (s ->> '$')::DOUBLE END AS epoch_s,
    CASE WHEN epoch_s >= 946684800 AND epoch_s < 4102444800
        THEN make_timestamp(round(epoch_s * 1000000)::BIGINT) END AS event_time
FROM picked
