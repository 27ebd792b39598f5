-- uses: building_sides
WITH addresses AS (SELECT id AS node_id, lat, lon FROM located_nodes WHERE list_contains(keys, 'addr:street')),
inside AS (
    SELECT node_id, way_id
    FROM addresses a
    JOIN building_sides s ON a.lat >= least(s.lat, s.next_lat) AND a.lat < greatest(s.lat, s.next_lat)
    WHERE a.lon < s.lon + (a.lat - s.lat) * (s.next_lon - s.lon) / (s.next_lat - s.lat)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT node_id, count(way_id) AS buildings, min(way_id) AS way_id
FROM addresses
LEFT JOIN inside USING (node_id)
GROUP BY node_id
