-- The sides of the closed, fully located buildings, each with the position of its ring's first node.
-- uses: way_stops
SELECT a.way_id, a.lat, a.lon, b.lat AS next_lat, b.lon AS next_lon, ring.lat0, ring.lon0
FROM (
    SELECT way_id, arg_min(lat, pos) AS lat0, arg_min(lon, pos) AS lon0
    FROM way_stops
    WHERE is_building
    GROUP BY way_id
    HAVING count(lat) = count(*) AND count(DISTINCT node_id) >= 3 AND arg_min(node_id, pos) = arg_max(node_id, pos)
) ring
JOIN way_stops a ON a.way_id = ring.way_id
JOIN way_stops b ON b.way_id = a.way_id AND b.pos = a.pos + 1
