WITH versions AS (
    SELECT
        kind, id, version, uid,
        CASE WHEN change_type != 'delete' THEN (lat, lon, node_refs, list_sort(tags)) END AS state
    FROM map_edits
    QUALIFY row_number() OVER (PARTITION BY kind, id, version ORDER BY edit_id DESC) = 1
)
SELECT kind, id, count(*) AS versions, count(*) FILTER (is_revert) AS reverts, count(DISTINCT uid) AS editors
FROM (
    SELECT
        *,
        state IS DISTINCT FROM lag(state) OVER (PARTITION BY kind, id ORDER BY version)
            AND version > min(version) OVER (PARTITION BY kind, id, state) AS is_revert
    FROM versions
)
GROUP BY kind, id
HAVING reverts > 0
