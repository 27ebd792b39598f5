-- One row per tag of the extracts' well-formed records, with its record.
-- uses: xml_elements
SELECT
    kind,
    id,
    tags,
    len(node_refs) AS node_count,
    generate_subscripts(tags, 1) AS place,
    unnest(tags, recursive := true)
FROM xml_elements
WHERE source = 'record'
