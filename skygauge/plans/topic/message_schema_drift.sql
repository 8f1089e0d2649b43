WITH fields AS (
    SELECT appended_at, f.key AS field_name, f.type, try_cast(f.value ->> '$' AS DOUBLE) AS number
    FROM {{decoded_messages}}, json_each(doc) f
    QUALIFY row_number() OVER (PARTITION BY partition_id, msg_offset, f.key ORDER BY f.id DESC) = 1
)
SELECT
    field_name,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(type)
        WHEN isfinite(number) AND number = floor(number) THEN 'whole'
        ELSE 'fraction'
    END AS value_kind,
    field_name IN ('city', 'province', 'temperature', 'humidity', 'wind_speed', 'timestamp')
        AS in_schema,
    count(*) AS n_messages,
    min(appended_at) AS first_seen,
    max(appended_at) AS last_seen
FROM fields
GROUP BY ALL
