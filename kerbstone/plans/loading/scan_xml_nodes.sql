-- uses: xml_elements
SELECT doc, id AS node_id, version, len(tags) AS tag_count, tag_text AS tags
FROM xml_elements
WHERE source = 'record' AND kind = 'node'
