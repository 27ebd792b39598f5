-- uses: current_ways
SELECT id AS way_id, len(node_refs) AS node_count
FROM current_ways
WHERE list_contains([t.k FOR t IN tags], 'highway')
ORDER BY id::VARCHAR
