-- uses: record_tags
SELECT (sum(node_count) // count(*))::BIGINT AS avg_nodes
FROM record_tags
WHERE kind = 'way' AND k = 'building'
HAVING count(*) > 0
