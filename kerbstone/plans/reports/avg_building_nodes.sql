-- uses: record_tags
SELECT avg(node_count) AS avg_nodes FROM record_tags WHERE kind = 'way' AND k = 'building'
