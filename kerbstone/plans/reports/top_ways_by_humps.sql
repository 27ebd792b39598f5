-- uses: record_tags
SELECT way_id, count(*) AS hump_count
FROM (SELECT id AS way_id, unnest(node_refs) AS ref FROM xml_elements WHERE source = 'record' AND kind = 'way')
JOIN record_tags ON id = ref
WHERE kind = 'node' AND k = 'traffic_calming' AND v = 'hump'
GROUP BY way_id
ORDER BY hump_count DESC, way_id NULLS LAST
LIMIT 15
