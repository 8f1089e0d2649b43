WITH populations AS (
    SELECT city, admin_name AS province, max(population::BIGINT) AS people
    FROM locations
    WHERE regexp_full_match(population, ' *[0-9]{1,10} *')
    GROUP BY ALL
), hourly AS (
    SELECT city, province, hour_start, avg(temperature) AS mean, max(temperature) AS high
    FROM {{temperatures}} GROUP BY ALL
)
SELECT
    province, hour_start,
    count(*) AS n_places,
    sum(people)::BIGINT AS population,
    sum(people * mean) / sum(people) AS weighted_temp,
    sum(if(high >= 35, people, 0))::BIGINT AS population_in_heat
FROM hourly JOIN populations USING (city, province)
WHERE people > 0
GROUP BY ALL
