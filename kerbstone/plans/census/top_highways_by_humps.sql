-- uses: way_stops, hump_nodes
SELECT
    way_id,
    row_number() OVER (ORDER BY count(DISTINCT node_id) DESC, way_id) AS rank_no,
    count(DISTINCT node_id) AS hump_count,
    highway_type,
    street
FROM way_stops JOIN hump_nodes USING (node_id)
WHERE is_highway
GROUP BY way_id, highway_type, street
QUALIFY rank_no <= 15
