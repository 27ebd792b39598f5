-- uses: way_stops, gate_nodes
SELECT
    wanted.highway_type,
    count(DISTINCT t.id) AS ways,
    count(DISTINCT passage.way_id) AS gated_ways,
    count(DISTINCT passage.node_id) AS gates
FROM (SELECT unnest(['path', 'service', 'road', 'unclassified']) AS highway_type) wanted
LEFT JOIN current_tags t ON t.kind = 'way' AND t.k = 'highway' AND t.v = wanted.highway_type
LEFT JOIN (SELECT way_id, node_id FROM way_stops JOIN gate_nodes USING (node_id)) passage ON passage.way_id = t.id
GROUP BY wanted.highway_type
