-- uses: current_ways
SELECT id AS way_id, len(node_refs) AS node_count, row_number() OVER (ORDER BY len(node_refs) DESC, id) AS rank_no
FROM current_ways
WHERE is_highway
