-- uses: record_tags
SELECT id AS way_id, sum(node_count)::BIGINT AS node_count
FROM record_tags
WHERE kind = 'way' AND k = 'highway'
GROUP BY id
