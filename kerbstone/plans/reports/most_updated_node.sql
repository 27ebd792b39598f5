-- uses: xml_elements
SELECT id AS node_id, version
FROM xml_elements
WHERE source = 'record' AND kind = 'node'
ORDER BY version DESC NULLS LAST, id NULLS LAST
LIMIT 1
