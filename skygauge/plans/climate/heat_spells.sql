WITH hot_days AS (
    SELECT
        city, province, local_date,
        max(temperature) AS high,
        local_date - row_number() OVER (PARTITION BY city, province ORDER BY local_date)::INTEGER
            AS spell
    FROM {{temperatures}}
    GROUP BY city, province, local_date
    HAVING high >= 35
)
SELECT
    city, province,
    min(local_date) AS first_date,
    max(local_date) AS last_date,
    count(*)::INTEGER AS n_days,
    max(high) AS peak_temp,
    first(local_date ORDER BY high DESC, local_date) AS peak_date
FROM hot_days
GROUP BY city, province, spell
HAVING count(*) >= 2
