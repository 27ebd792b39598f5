-- uses: way_segments
WITH routes AS (
    SELECT
        id AS relation_id,
        [t.v FOR t IN tags IF t.k = 'route'][1] AS route,
        [t.v FOR t IN tags IF t.k = 'name'][1] AS name,
        [m.ref FOR m IN members IF m.kind = 'way' AND coalesce(m.role, '') NOT SIMILAR TO '(stop|platform).*']
            AS way_ids
    FROM current_elements
    WHERE kind = 'relation' AND list_contains(tags, {'k': 'type', 'v': 'route'})
),
ends AS (
    SELECT id, if(node_refs[1] = node_refs[-1], node_refs, [node_refs[1], node_refs[-1]]) AS joints FROM current_ways
),
legs AS (
    SELECT relation_id, way_ids, generate_subscripts(way_ids, 1) AS place, unnest(way_ids) AS way_id FROM routes
)
SELECT
    relation_id, route, name,
    count(place) AS ways,
    count(place) - count(here.id) AS missing_ways,
    count(*) FILTER (NOT list_has_any(here.joints, behind.joints)) AS gaps,
    coalesce(sum(length_m), 0) AS length_m
FROM routes
LEFT JOIN legs USING (relation_id)
LEFT JOIN ends here ON here.id = way_id
LEFT JOIN ends behind ON behind.id = legs.way_ids[place - 1]
LEFT JOIN (SELECT way_id, sum(length_m) AS length_m FROM way_segments GROUP BY way_id) USING (way_id)
GROUP BY relation_id, route, name
