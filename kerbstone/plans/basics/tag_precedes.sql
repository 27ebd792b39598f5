-- uses: current_ways
SELECT id, v, list_contains(tags[:place], {'k': 'barrier', 'v': 'lift_gate'}) AS after_lift_gate
FROM (SELECT id, tags, generate_subscripts(tags, 1) AS place, unnest(tags, recursive := true) FROM current_ways)
WHERE k = 'highway'
