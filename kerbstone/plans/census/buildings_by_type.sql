-- uses: current_elements
SELECT
    kind,
    [t.v FOR t IN tags IF t.k = 'building'][1] AS building_type,
    count(*) AS buildings,
    count(*) FILTER (list_contains(keys, 'addr:street')) AS with_street,
    avg(list_unique(node_refs)) AS avg_nodes
FROM current_elements
WHERE list_contains(keys, 'building') AND building_type IS DISTINCT FROM 'no'
GROUP BY ALL
