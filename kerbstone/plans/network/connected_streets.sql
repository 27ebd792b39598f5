-- uses: way_stops, hump_nodes
WITH RECURSIVE touching AS (
    SELECT DISTINCT a.way_id, b.way_id AS other
    FROM way_stops a JOIN way_stops b USING (node_id, street)
    WHERE a.is_highway AND b.is_highway
),
reached(way_id, street, label) AS (
    SELECT id, street, id FROM current_ways WHERE is_highway AND street IS NOT NULL
    UNION SELECT other, street, label FROM reached JOIN touching USING (way_id) WHERE label < other
)
SELECT
    street_id, street,
    count(DISTINCT way_id) AS ways,
    count(DISTINCT s.node_id) AS node_count,
    count(DISTINCT h.node_id) AS hump_count
FROM (SELECT way_id, street, min(label) AS street_id FROM reached GROUP BY ALL)
LEFT JOIN way_stops s USING (way_id, street)
LEFT JOIN hump_nodes h ON h.node_id = s.node_id
GROUP BY street_id, street
