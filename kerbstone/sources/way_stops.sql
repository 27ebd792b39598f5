-- One row per reference of the current ways, with the node's position if it is located.
-- uses: current_ways, located_nodes
SELECT r.*, n.lat, n.lon
FROM (
    SELECT
        id AS way_id, is_highway, is_building, highway_type, street,
        generate_subscripts(node_refs, 1) - 1 AS pos, unnest(node_refs) AS node_id
    FROM current_ways
) r
LEFT JOIN located_nodes n ON n.id = r.node_id
