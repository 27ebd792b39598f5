-- The current ways, with the first values of their commonest keys.
-- uses: current_elements
SELECT
    *,
    list_contains(keys, 'highway') AS is_highway,
    list_contains(keys, 'building') AS is_building,
    [t.v FOR t IN tags IF t.k = 'highway'][1] AS highway_type,
    [t.v FOR t IN tags IF t.k = 'name'][1] AS street
FROM current_elements
WHERE kind = 'way'
