-- uses: edited_elements
SELECT DISTINCT way_id, node_id, edit_id, uid
FROM (SELECT id AS way_id, unnest(node_refs) AS node_id FROM edited_elements WHERE kind = 'way')
JOIN (
    SELECT id AS node_id, edit_id, uid
    FROM map_edits ANTI JOIN edited_elements USING (kind, id)
    WHERE kind = 'node'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, edit_id DESC) = 1
) USING (node_id)
