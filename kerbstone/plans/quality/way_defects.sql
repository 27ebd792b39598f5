-- uses: way_stops, current_tags
SELECT id AS way_id, 'too_few_nodes' AS defect, 1::BIGINT AS n FROM current_ways WHERE list_unique(node_refs) < 2
UNION ALL
SELECT id, 'open_building', 1
FROM current_ways
WHERE is_building AND (len(node_refs) >= 4 AND node_refs[1] = node_refs[-1]) IS NOT TRUE
UNION ALL
SELECT way_id, 'doubled_node', count(*)
FROM way_stops a JOIN way_stops b USING (way_id, node_id)
WHERE b.pos = a.pos + 1
GROUP BY way_id
UNION ALL
SELECT id, 'repeated_key', count(k)
FROM (SELECT id, k FROM current_tags WHERE kind = 'way' AND k IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
GROUP BY id
UNION ALL
SELECT id, 'incomplete_tag', count(*)
FROM current_tags
WHERE kind = 'way' AND (coalesce(k, '') = '' OR coalesce(v, '') = '')
GROUP BY id
