-- uses: edited_elements
SELECT v AS street, count(*) FILTER (is_before) AS n_before, count(*) FILTER (NOT is_before) AS n_after
FROM (
    SELECT true AS is_before, unnest(tags, recursive := true) FROM current_elements WHERE kind != 'relation'
    UNION ALL SELECT false, unnest(tags, recursive := true) FROM edited_elements
)
WHERE k = 'addr:street' AND v IS NOT NULL
GROUP BY v
