-- uses: record_tags
SELECT highway.v AS highway_type, count(*) AS n
FROM record_tags highway
JOIN record_tags gate USING (kind, id)
WHERE kind = 'way'
    AND highway.k = 'highway' AND highway.v IN ('path', 'service', 'road', 'unclassified')
    AND gate.k = 'barrier' AND gate.v = 'lift_gate'
GROUP BY highway.v
