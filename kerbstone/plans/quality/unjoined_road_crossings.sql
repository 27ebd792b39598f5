-- uses: way_stops
WITH segments AS (
    SELECT a.way_id, a.pos, a.lon AS x, a.lat AS y, b.lon AS end_x, b.lat AS end_y, end_x - x AS dx, end_y - y AS dy
    FROM way_stops a
    JOIN way_stops b ON b.way_id = a.way_id AND b.pos = a.pos + 1
    JOIN current_ways w ON w.id = a.way_id
    WHERE a.is_highway AND a.lat IS NOT NULL AND b.lat IS NOT NULL
        AND len([t FOR t IN w.tags IF t.k IN ('bridge', 'tunnel') AND t.v != 'no']) = 0
),
pairs AS (
    SELECT
        a.way_id AS way_a, a.pos AS pos_a, b.way_id AS way_b, b.pos AS pos_b, a.x, a.y, a.dx, a.dy,
        a.dx * b.dy - a.dy * b.dx AS turn,
        ((b.x - a.x) * b.dy - (b.y - a.y) * b.dx) / turn AS along_a,
        ((b.x - a.x) * a.dy - (b.y - a.y) * a.dx) / turn AS along_b
    FROM segments a
    JOIN segments b ON least(a.x, a.end_x) <= greatest(b.x, b.end_x) AND least(b.x, b.end_x) <= greatest(a.x, a.end_x)
    WHERE a.way_id < b.way_id
        AND NOT list_has_any([(a.x, a.y), (a.end_x, a.end_y)], [(b.x, b.y), (b.end_x, b.end_y)])
)
SELECT way_a, pos_a, way_b, pos_b, y + along_a * dy AS lat, x + along_a * dx AS lon
FROM pairs
WHERE along_a > 0 AND along_a < 1 AND along_b > 0 AND along_b < 1
