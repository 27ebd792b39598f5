-- uses: way_stops
SELECT *
FROM (
    SELECT 'way' AS parent_kind, way_id AS parent_id, pos, 'node' AS ref_kind, node_id AS ref_id FROM way_stops
    UNION ALL
    SELECT kind, id, generate_subscripts(members, 1) - 1, unnest(members).kind, unnest(members).ref
    FROM current_elements
)
ANTI JOIN current_elements ON kind = ref_kind AND id = ref_id
