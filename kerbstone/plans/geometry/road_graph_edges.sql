-- uses: way_segments
WITH marked AS (
    SELECT
        *,
        lag(pos) OVER (PARTITION BY way_id ORDER BY pos) IS DISTINCT FROM pos - 1 OR node_id IN (
            SELECT node_id FROM way_stops WHERE is_highway GROUP BY node_id HAVING count(node_id) > 1
        ) AS starts_edge
    FROM way_segments
    WHERE is_highway
)
SELECT
    way_id, min(pos) AS start_pos, max(pos) + 1 AS end_pos,
    arg_min(node_id, pos) AS from_node, arg_max(next_node, pos) AS to_node, sum(length_m) AS length_m
FROM (SELECT *, count(*) FILTER (starts_edge) OVER (PARTITION BY way_id ORDER BY pos) AS edge_no FROM marked)
GROUP BY way_id, edge_no
