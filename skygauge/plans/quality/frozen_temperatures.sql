WITH points AS (
    SELECT DISTINCT city, province, epoch_s, local_time, temperature FROM {{temperatures}}
), numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY city, province ORDER BY epoch_s, temperature)
            - row_number() OVER (PARTITION BY city, province, temperature ORDER BY epoch_s) AS run
    FROM points
)
SELECT
    city, province,
    min(local_time) AS started_at,
    max(local_time) AS ended_at,
    temperature,
    count(*) AS n_points
FROM numbered
GROUP BY city, province, temperature, run
HAVING count(*) >= 3 AND max(epoch_s) - min(epoch_s) >= 7200
