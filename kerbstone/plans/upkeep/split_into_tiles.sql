-- uses: way_stops
WITH homes AS (
    SELECT id AS node_id, floor(lat * 128)::BIGINT AS tile_y, floor(lon * 128)::BIGINT AS tile_x FROM located_nodes
),
tile_ways AS (SELECT DISTINCT way_id, tile_y, tile_x FROM way_stops JOIN homes USING (node_id)),
extras AS (
    SELECT node_id, tile_y, tile_x
    FROM tile_ways JOIN way_stops USING (way_id)
    WHERE node_id IN (SELECT id FROM map_nodes)
    EXCEPT SELECT * FROM homes
)
SELECT tile_y, tile_x, home_nodes, coalesce(ways, 0) AS ways, coalesce(extra_nodes, 0) AS extra_nodes
FROM (SELECT tile_y, tile_x, count(*) AS home_nodes FROM homes GROUP BY ALL)
LEFT JOIN (SELECT tile_y, tile_x, count(*) AS ways FROM tile_ways GROUP BY ALL) USING (tile_y, tile_x)
LEFT JOIN (SELECT tile_y, tile_x, count(*) AS extra_nodes FROM extras GROUP BY ALL) USING (tile_y, tile_x)
