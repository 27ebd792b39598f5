-- uses: current_elements
WITH RECURSIVE direct AS (
    SELECT DISTINCT id AS relation_id, m.kind, m.ref AS member_id
    FROM (SELECT id, unnest(members) AS m FROM current_elements)
    WHERE m.kind IN ('node', 'way', 'relation') AND m.ref IS NOT NULL
),
-- No shortest chain is longer than there are relations, which ends the walk around a cycle.
nested(outer_id, relation_id, depth) AS (
    SELECT relation_id, relation_id, 0 FROM direct
    UNION
    SELECT outer_id, member_id, depth + 1
    FROM nested JOIN direct USING (relation_id)
    WHERE kind = 'relation' AND depth < (SELECT count(*) FROM map_relations)
)
SELECT outer_id AS relation_id, kind, member_id, min(depth) + 1 AS depth
FROM (SELECT outer_id, relation_id, min(depth) AS depth FROM nested GROUP BY ALL) JOIN direct USING (relation_id)
GROUP BY outer_id, kind, member_id
