-- uses: way_stops
SELECT id AS node_id, doc, lat, lon
FROM current_elements
ANTI JOIN (
    SELECT node_id FROM way_stops
    UNION SELECT unnest([m.ref FOR m IN members IF m.kind = 'node']) FROM current_elements
) used ON used.node_id = id
WHERE kind = 'node' AND len(tags) = 0
