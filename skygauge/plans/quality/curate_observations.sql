WITH used AS (
    SELECT
        *,
        [trim(regexp_replace(replace(lower(strip_accents(name)), 'đ', 'd'), '[\s\v]+', ' ', 'g'))
            FOR name IN [city, province]] AS folded,
        count(*) OVER (PARTITION BY city, province) AS n_uses
    FROM observations
    WHERE epoch_s >= 946684800 AND epoch_s < 4102444800
), respelt AS (
    SELECT
        *,
        if(city IS NULL OR province IS NULL, [city, province], first_value([city, province])
            OVER (PARTITION BY folded ORDER BY n_uses DESC, city, province)) AS place
    FROM used
), moments AS (
    SELECT
        place[1] AS city, place[2] AS province, epoch_s,
        quantile_disc(DISTINCT temperature, 0.5)
            FILTER (isfinite(temperature) AND temperature BETWEEN -90 AND 60) AS temperature,
        quantile_disc(DISTINCT humidity, 0.5) FILTER (humidity BETWEEN 0 AND 100) AS humidity,
        quantile_disc(DISTINCT wind_speed, 0.5)
            FILTER (isfinite(wind_speed) AND wind_speed BETWEEN 0 AND 400) AS wind_speed,
        count(*) AS n_rows
    FROM respelt
    GROUP BY place, epoch_s
), linked AS (
    SELECT
        *,
        round(temperature - lag(temperature) OVER series, 6) AS over_previous,
        round(temperature - lead(temperature) OVER series, 6) AS over_next,
        greatest(epoch_s - lag(epoch_s) OVER series, lead(epoch_s) OVER series - epoch_s)
            AS apart_s,
        row_number() OVER series
            - row_number() OVER (PARTITION BY city, province, temperature ORDER BY epoch_s) AS run
    FROM moments
    WINDOW series AS (PARTITION BY city, province, temperature IS NULL ORDER BY epoch_s)
)
SELECT
    city, province, epoch_s, temperature, humidity, wind_speed, n_rows,
    CASE
        WHEN temperature IS NULL THEN 'missing'
        WHEN apart_s <= 7200
            AND (over_previous > 8 AND over_next > 8 OR over_previous < -8 AND over_next < -8)
            THEN 'spike'
        WHEN count(*) OVER alike >= 3 AND max(epoch_s) OVER alike - min(epoch_s) OVER alike >= 7200
            THEN 'frozen'
        ELSE 'ok'
    END AS temp_flag
FROM linked
WINDOW alike AS (PARTITION BY city, province, temperature, run)
