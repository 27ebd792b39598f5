-- uses: element_rows
WITH versions AS (
    SELECT *, lag(version) OVER (PARTITION BY kind, id ORDER BY version) AS previous_version
    FROM (
        SELECT kind, id, version, CASE WHEN change_type = 'delete' THEN [] ELSE tags END AS tags
        FROM (SELECT * FROM element_rows UNION ALL BY NAME SELECT * FROM map_edits)
        WHERE kind IN ('node', 'way') AND version IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY kind, id, version ORDER BY edit_id DESC NULLS LAST, doc) = 1
    )
),
states AS (
    SELECT kind, id, version, k, arg_min(v, pos) AS v
    FROM (SELECT kind, id, version, generate_subscripts(tags, 1) AS pos, unnest(tags, recursive := true) FROM versions)
    WHERE k IS NOT NULL AND v IS NOT NULL
    GROUP BY ALL
),
olds AS (
    SELECT kind, id, later.version, k, v AS old_v
    FROM states JOIN versions later USING (kind, id)
    WHERE later.previous_version = states.version
)
SELECT
    kind, id, version, k, previous_version,
    CASE WHEN old_v IS NULL THEN 'added' WHEN v IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    old_v,
    v AS new_v
FROM states FULL JOIN olds USING (kind, id, version, k) JOIN versions USING (kind, id, version)
WHERE old_v IS DISTINCT FROM v AND (previous_version IS NOT NULL OR version = 1)
