-- uses: record_tags
SELECT id AS way_id, node_count
FROM record_tags
WHERE kind = 'way' AND k = 'highway'
ORDER BY node_count DESC, id NULLS LAST
LIMIT 20
