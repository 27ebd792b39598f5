-- uses: way_stops
WITH RECURSIVE touching AS (
    SELECT DISTINCT a.way_id, b.way_id AS other
    FROM way_stops a JOIN way_stops b USING (node_id)
    WHERE a.is_highway AND b.is_highway
),
reached(way_id, label) AS (
    SELECT id, id FROM current_ways WHERE is_highway
    UNION SELECT other, label FROM reached JOIN touching USING (way_id) WHERE label < other
)
SELECT way_id, min(label) AS component_id, count(*) OVER (PARTITION BY min(label)) AS component_ways
FROM reached
GROUP BY way_id
