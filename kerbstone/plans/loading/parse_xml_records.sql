-- uses: xml_elements
SELECT
    text_id AS record_id,
    kind,
    id,
    version,
    len(node_refs) AS node_count,
    member_count,
    len(tags) AS tag_count,
    tag_text AS tags
FROM xml_elements
WHERE source = 'column' AND kind IN ('node', 'way', 'relation')
