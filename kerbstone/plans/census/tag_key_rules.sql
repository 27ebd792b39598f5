-- uses: current_tags
WITH items AS (SELECT DISTINCT kind, id, k FROM current_tags WHERE k IS NOT NULL),
tagged AS (SELECT count(DISTINCT (kind, id)) AS n FROM items),
singles AS (SELECT k, count(*) AS n FROM items GROUP BY k),
pairs AS (
    SELECT a.k AS x, b.k AS y, count(*) AS n FROM items a JOIN items b USING (kind, id) WHERE a.k != b.k GROUP BY ALL
),
triples AS (
    SELECT a.k AS x, b.k AS y, c.k AS z, count(*) AS n
    FROM items a JOIN items b USING (kind, id) JOIN items c USING (kind, id)
    WHERE a.k < b.k AND c.k NOT IN (a.k, b.k)
    GROUP BY ALL
),
rules AS (
    SELECT x AS if_key, NULL AS and_key, y AS then_key, pairs.n AS elements, pairs.n / singles.n AS confidence
    FROM pairs JOIN singles ON k = x
    UNION ALL
    SELECT x, y, z, triples.n, triples.n / pairs.n FROM triples JOIN pairs USING (x, y)
)
SELECT rules.*, confidence * (FROM tagged) / singles.n AS lift
FROM rules JOIN singles ON k = then_key
WHERE elements * 500 >= (FROM tagged) AND confidence >= 0.5
