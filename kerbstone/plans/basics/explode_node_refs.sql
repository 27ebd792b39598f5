-- uses: current_ways
SELECT id AS way_id, unnest(node_refs) AS node_id FROM current_ways
