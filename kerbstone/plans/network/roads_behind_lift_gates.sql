-- uses: way_stops, gate_nodes
WITH RECURSIVE links AS (
    SELECT unnest([a.node_id, b.node_id]) AS node_id, unnest([b.node_id, a.node_id]) AS other
    FROM way_stops a JOIN way_stops b ON b.way_id = a.way_id AND b.pos = a.pos + 1
    WHERE a.is_highway AND a.node_id IS NOT NULL AND b.node_id IS NOT NULL
),
main_nodes AS (
    SELECT node_id
    FROM way_stops JOIN current_tags ON kind = 'way' AND id = way_id
    WHERE k = 'highway' AND v IN ('primary', 'secondary', 'tertiary')
    EXCEPT FROM gate_nodes
),
reached AS (FROM main_nodes UNION SELECT other FROM reached JOIN links USING (node_id)),
freely_reached AS (
    FROM main_nodes
    UNION SELECT other
    FROM freely_reached JOIN links USING (node_id)
    WHERE other NOT IN (FROM gate_nodes)
)
SELECT way_id, count(DISTINCT behind.node_id) AS nodes_behind, count(DISTINCT s.node_id) AS node_count
FROM way_stops s
LEFT JOIN (FROM reached EXCEPT FROM freely_reached EXCEPT FROM gate_nodes) behind ON behind.node_id = s.node_id
WHERE is_highway
GROUP BY way_id
HAVING nodes_behind > 0
