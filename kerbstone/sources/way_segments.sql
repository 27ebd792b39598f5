-- Adjacent located references of the current ways, with their great-circle distance.
-- uses: way_stops
SELECT
    a.way_id, a.is_highway, a.highway_type, a.pos, a.node_id, b.node_id AS next_node,
    2 * 6371000 * asin(sqrt(
        sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
    )) AS length_m
FROM way_stops a
JOIN way_stops b ON b.way_id = a.way_id AND b.pos = a.pos + 1
WHERE a.lat IS NOT NULL AND b.lat IS NOT NULL
