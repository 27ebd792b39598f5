-- The rows of the three map tables together, with the tags' keys and their flattened text.
SELECT
    *,
    [t.k FOR t IN tags] AS keys,
    coalesce(array_to_string([concat(t.k, '=', t.v) FOR t IN tags], '|'), '') AS tag_text
FROM (
    SELECT 'node' AS kind, * FROM map_nodes
    UNION ALL BY NAME SELECT 'way' AS kind, * FROM map_ways
    UNION ALL BY NAME SELECT 'relation' AS kind, * FROM map_relations
)
