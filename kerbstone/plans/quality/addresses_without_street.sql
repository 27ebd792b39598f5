-- uses: way_stops
WITH addresses AS (
    FROM (SELECT id AS node_id, [t.v FOR t IN tags IF t.k = 'addr:street'][1] AS street, lat, lon FROM located_nodes)
    WHERE street IS NOT NULL
),
-- The angles at the earth's centre between the address, a road node and the next one.
triangles AS (
    SELECT a.node_id, [
        2 * asin(sqrt(
            sin(radians(p[3] - p[1]) / 2) ^ 2
            + cos(radians(p[1])) * cos(radians(p[3])) * sin(radians(p[4] - p[2]) / 2) ^ 2
        ))
        FOR p IN [[a.lat, a.lon, r.lat, r.lon], [a.lat, a.lon, n.lat, n.lon], [r.lat, r.lon, n.lat, n.lon]]
    ] AS sides
    FROM addresses a
    JOIN way_stops r ON r.is_highway AND r.street = a.street
    LEFT JOIN way_stops n ON n.way_id = r.way_id AND n.pos = r.pos + 1
),
-- The law of haversines gives the cosine of the corner at the road node.
corners AS (
    SELECT *, 1 - 2 * (sin(sides[2] / 2) ^ 2 - sin((sides[1] - sides[3]) / 2) ^ 2)
        / nullif(sin(sides[1]) * sin(sides[3]), 0) AS cosine
    FROM triangles
)
FROM addresses
WHERE node_id NOT IN (
    SELECT node_id
    FROM corners
    WHERE 6371000 * sides[1] <= 200 OR (
        atan2(sin(sides[1]) * cosine, cos(sides[1])) BETWEEN 0 AND sides[3]
        AND sin(sides[1]) ^ 2 * (1 - cosine ^ 2) <= sin(200 / 6371000) ^ 2
    )
)
