-- uses: current_ways
SELECT id AS way_id, len(node_refs) AS node_count FROM current_ways
