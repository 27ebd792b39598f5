-- uses: record_tags
SELECT v AS highway_type, count(*) FILTER (list_contains(tags[:place], {'k': 'barrier', 'v': 'lift_gate'})) AS n
FROM record_tags
WHERE kind = 'way' AND k = 'highway' AND v IN ('path', 'service', 'road', 'unclassified')
GROUP BY v
