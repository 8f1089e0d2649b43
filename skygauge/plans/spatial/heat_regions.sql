WITH RECURSIVE cells AS MATERIALIZED (
    SELECT
        {d: local_date, y: floor(8 * lat)::INTEGER, x: floor(8 * lng)::INTEGER} AS cell,
        max(temperature) AS max_temp
    FROM {{temperatures}} JOIN {{sites}} USING (city, province)
    GROUP BY ALL
    HAVING max_temp >= 35
), links AS MATERIALIZED (
    SELECT a.cell, b.cell AS other
    FROM cells a
    JOIN cells b
        ON abs(a.cell.d - b.cell.d) + abs(a.cell.y - b.cell.y) + abs(a.cell.x - b.cell.x) <= 1
), reachable AS (
    SELECT cell, cell AS source FROM links GROUP BY cell HAVING cell = min(other)
    UNION
    SELECT other, source FROM reachable JOIN links USING (cell)
), events AS (
    SELECT cell, min(source) AS event FROM reachable GROUP BY cell
)
SELECT
    cell.d AS local_date, cell.y AS cell_y, cell.x AS cell_x, max_temp,
    event.d AS event_date, event.y AS event_y, event.x AS event_x,
    count(*) OVER (PARTITION BY event) AS event_size
FROM cells JOIN events USING (cell)
