-- uses: xml_elements
SELECT
    doc,
    id AS way_id,
    len(node_refs) AS node_count,
    coalesce(array_to_string([coalesce(ref::VARCHAR, 'null') FOR ref IN node_refs], ','), '') AS node_refs,
    len(tags) AS tag_count,
    tag_text AS tags
FROM xml_elements
WHERE source = 'record' AND kind = 'way'
