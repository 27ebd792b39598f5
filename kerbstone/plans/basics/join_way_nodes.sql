-- uses: current_ways
SELECT way_id, node_id, node_version
FROM (SELECT id AS way_id, unnest(node_refs) AS node_id FROM current_ways)
JOIN (SELECT id AS node_id, max(version) AS node_version FROM map_nodes GROUP BY id) USING (node_id)
