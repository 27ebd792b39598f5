SELECT doc, count(*) FILTER (list_contains(tags, {'k': 'barrier', 'v': 'lift_gate'})) AS lift_gates
FROM (SELECT DISTINCT * FROM map_nodes)
GROUP BY doc
