-- uses: way_segments, hump_nodes
SELECT
    highway_type,
    count(id) AS ways,
    coalesce(sum(length_m), 0) AS length_m,
    count(DISTINCT node_id) AS humps,
    1000 * count(DISTINCT node_id) / nullif(sum(length_m), 0) AS humps_per_km
FROM (
    SELECT highway_type, id FROM current_ways WHERE is_highway
    UNION ALL BY NAME SELECT highway_type, length_m FROM way_segments WHERE is_highway
    UNION ALL BY NAME SELECT highway_type, node_id FROM way_stops JOIN hump_nodes USING (node_id) WHERE is_highway
)
GROUP BY highway_type
