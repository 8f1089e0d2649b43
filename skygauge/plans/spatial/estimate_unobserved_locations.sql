WITH places AS {{sites}}, observed AS (
    SELECT location_id, local_date, avg(temperature) AS mean
    FROM {{temperatures}} JOIN places USING (city, province)
    GROUP BY ALL
), nearest AS (
    SELECT d.location_id, o.local_date, other_id, mean, greatest(1, round(metres)) AS distance
    FROM {{location_distances}} d
    JOIN places p ON p.location_id = d.location_id
    JOIN observed o ON o.location_id = d.other_id
    ANTI JOIN observed own ON own.location_id = d.location_id AND own.local_date = o.local_date
    WHERE distance <= 25000
    QUALIFY row_number() OVER (
        PARTITION BY d.location_id, o.local_date ORDER BY distance, other_id
    ) <= 4
)
SELECT
    location_id, local_date,
    count(*)::INTEGER AS n_neighbours,
    first(other_id ORDER BY distance, other_id) AS nearest_id,
    sum(mean / distance ^ 2) / sum(1 / distance ^ 2) AS estimated_temp
FROM nearest
GROUP BY ALL
