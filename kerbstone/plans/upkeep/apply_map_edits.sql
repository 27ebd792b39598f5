-- uses: edited_elements
SELECT
    kind, id, version,
    edit_id IS NOT NULL AS edited,
    CASE kind WHEN 'node' THEN lat END AS lat,
    CASE kind WHEN 'node' THEN lon END AS lon,
    CASE kind WHEN 'way' THEN len(node_refs) ELSE 0 END AS node_count,
    coalesce(array_to_string([concat(t.k, '=', t.v) FOR t IN tags], '|'), '') AS tags
FROM edited_elements
