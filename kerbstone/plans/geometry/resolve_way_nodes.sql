-- uses: way_stops
SELECT way_id, pos, node_id, n.lat, n.lon, len(tags) AS tag_count
FROM way_stops JOIN current_elements n ON kind = 'node' AND id = node_id
