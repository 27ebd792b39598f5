-- uses: current_tags
SELECT id, highway.v, count(*) AS pairs
FROM current_tags highway
JOIN current_tags gate USING (kind, id)
WHERE kind = 'way'
    AND highway.k = 'highway' AND highway.v IN ('path', 'service', 'road', 'unclassified')
    AND gate.k = 'barrier' AND gate.v = 'lift_gate'
GROUP BY ALL
