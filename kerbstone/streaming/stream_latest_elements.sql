SELECT
    kind, id, version, edit_id,
    change_type = 'delete' AS deleted,
    coalesce(array_to_string([concat(t.k, '=', t.v) FOR t IN tags], '|'), '') AS tags,
    count(DISTINCT version) OVER (PARTITION BY kind, id) AS versions_seen
FROM map_edits
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY version DESC, edit_id DESC) = 1
