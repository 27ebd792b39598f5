-- uses: way_stops
SELECT
    cells_per_degree,
    floor(lat * cells_per_degree)::BIGINT AS cell_y,
    floor(lon * cells_per_degree)::BIGINT AS cell_x,
    count(*) FILTER (list_contains(keys, 'building')) AS buildings,
    count(*) FILTER (list_contains(keys, 'addr:street')) AS addresses,
    count(*) FILTER (list_contains(tags, {'k': 'traffic_calming', 'v': 'hump'})) AS humps,
    count(*) FILTER (list_contains(tags, {'k': 'barrier', 'v': 'lift_gate'})) AS lift_gates
FROM (
    SELECT *, unnest([8, 64, 512]) AS cells_per_degree
    FROM (
        SELECT keys, tags, lat, lon FROM located_nodes
        UNION ALL
        SELECT keys, tags, s.lat, s.lon
        FROM current_ways JOIN way_stops s ON way_id = id
        WHERE s.lat IS NOT NULL
        QUALIFY pos = min(pos) OVER (PARTITION BY id)
    )
)
GROUP BY ALL
HAVING buildings + addresses + humps + lift_gates > 0
