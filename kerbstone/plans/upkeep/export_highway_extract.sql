-- uses: way_stops
SELECT
    kind, id, version, lat, lon,
    coalesce(array_to_string(node_refs, ','), '') AS node_refs,
    regexp_replace(tag_text, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]', '', 'g') AS tags
FROM current_elements
WHERE (kind = 'way' AND list_contains(keys, 'highway'))
    OR (kind = 'node' AND id IN (SELECT node_id FROM way_stops WHERE is_highway))
