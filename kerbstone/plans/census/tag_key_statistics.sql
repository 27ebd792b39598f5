-- uses: current_tags
SELECT
    k,
    count(DISTINCT id) FILTER (kind = 'node') AS nodes,
    count(DISTINCT id) FILTER (kind = 'way') AS ways,
    count(DISTINCT id) FILTER (kind = 'relation') AS relations,
    count(*) AS uses,
    count(DISTINCT v) AS distinct_values,
    first(v ORDER BY value_uses DESC, v) AS top_value,
    max(value_uses) AS top_uses
FROM (SELECT *, count(v) OVER (PARTITION BY k, v) AS value_uses FROM current_tags WHERE k IS NOT NULL)
GROUP BY k
