-- uses: current_ways
SELECT id, concat(
    'Way ', id, ' has ', len(node_refs), ' nodes; building: ', list_contains([t.k FOR t IN tags], 'building'),
    '; name: ', [t.v FOR t IN tags IF t.k = 'name'][1]
) AS label
FROM current_ways
