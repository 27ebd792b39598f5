WITH marked AS (
    SELECT *, edited_at > lag(edited_at) OVER (PARTITION BY uid ORDER BY edited_at) + INTERVAL 30 MINUTES AS after_break
    FROM (SELECT DISTINCT edit_id, uid, edited_at, change_type FROM map_edits WHERE uid IS NOT NULL)
)
SELECT
    uid, min(edited_at) AS session_start, max(edited_at) AS session_end, count(*) AS edits,
    count(*) FILTER (change_type = 'create') AS creates,
    count(*) FILTER (change_type = 'delete') AS deletes
FROM (SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY uid ORDER BY edited_at) AS breaks FROM marked)
GROUP BY uid, breaks
