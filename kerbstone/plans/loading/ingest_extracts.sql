-- uses: xml_elements
SELECT
    r.doc,
    r.kind,
    count(id) AS loaded,
    count(*) - count(text_id) AS malformed,
    count(text_id) - count(id) AS bad_id,
    coalesce(sum(len(tags)) FILTER (id IS NOT NULL), 0)::BIGINT AS tag_count,
    coalesce(sum(len(node_refs) + member_count) FILTER (id IS NOT NULL), 0)::BIGINT AS ref_count,
    max(version) FILTER (id IS NOT NULL) AS max_version,
    r.doc IN (SELECT doc FROM extract_lines WHERE contains(line, '</osm>')) AS file_closed
FROM raw_records r
LEFT JOIN xml_elements e ON e.source = 'record' AND e.doc = r.doc AND e.text_id = r.record_no
GROUP BY r.doc, r.kind
