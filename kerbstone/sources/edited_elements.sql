-- The nodes and ways that remain after all edits. At an equal version the extract's row stays.
-- uses: current_elements
SELECT *
FROM (SELECT * FROM current_elements UNION ALL BY NAME SELECT * FROM map_edits)
WHERE kind IN ('node', 'way')
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY version DESC NULLS LAST, edit_id DESC NULLS FIRST) = 1
    AND change_type IS DISTINCT FROM 'delete'
