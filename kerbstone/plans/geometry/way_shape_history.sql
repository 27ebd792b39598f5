-- uses: current_elements
WITH states AS (
    SELECT kind, id, TIMESTAMP '-infinity' AS moment, version, NULL AS edit_id, false AS deleted, lat, lon, node_refs
    FROM current_elements
    UNION ALL
    SELECT kind, id, edited_at::TIMESTAMP, version, edit_id, change_type = 'delete', lat, lon, node_refs FROM map_edits
),
moments AS (
    SELECT id AS way_id, moment FROM states WHERE kind = 'way'
    UNION
    SELECT w.id, n.moment
    FROM (SELECT id, unnest(node_refs) AS ref FROM states WHERE kind = 'way') w
    JOIN states n ON n.kind = 'node' AND n.id = w.ref
),
versions AS (
    SELECT m.*, version, deleted, node_refs
    FROM moments m JOIN states s ON s.kind = 'way' AND s.id = m.way_id AND s.moment <= m.moment
    QUALIFY 1 = row_number() OVER (
        PARTITION BY way_id, m.moment ORDER BY version DESC NULLS LAST, edit_id DESC NULLS FIRST
    )
),
entries AS (
    SELECT
        way_id, r.moment, pos,
        CASE WHEN NOT deleted AND abs(lat) <= 90 AND abs(lon) <= 180 THEN {'lat': lat, 'lon': lon} END AS point
    FROM (SELECT way_id, moment, generate_subscripts(node_refs, 1) AS pos, unnest(node_refs) AS ref FROM versions) r
    LEFT JOIN (FROM states WHERE kind = 'node') s ON s.id = r.ref AND s.moment <= r.moment
    QUALIFY 1 = row_number() OVER (
        PARTITION BY way_id, r.moment, pos ORDER BY version DESC NULLS LAST, edit_id DESC NULLS FIRST
    )
),
outlines AS (
    SELECT way_id, moment, list(point ORDER BY pos) AS points, sum(2 * 6371000 * asin(sqrt(
        sin(radians(ahead.lat - point.lat) / 2) ^ 2
        + cos(radians(point.lat)) * cos(radians(ahead.lat)) * sin(radians(ahead.lon - point.lon) / 2) ^ 2
    ))) AS length_m
    FROM (SELECT *, lead(point) OVER (PARTITION BY way_id, moment ORDER BY pos) AS ahead FROM entries)
    GROUP BY way_id, moment
),
changes AS (
    FROM (
        SELECT *, CASE WHEN NOT deleted THEN coalesce(points, []) END AS shape
        FROM versions LEFT JOIN outlines USING (way_id, moment)
    )
    QUALIFY shape IS DISTINCT FROM lag(shape) OVER (PARTITION BY way_id ORDER BY moment)
)
SELECT
    way_id, count(shape) OVER history AS shape_no, nullif(moment, TIMESTAMP '-infinity') AS valid_from,
    lead(moment) OVER history AS valid_to, version, coalesce(length_m, 0) AS length_m
FROM changes
WINDOW history AS (PARTITION BY way_id ORDER BY moment)
QUALIFY shape IS NOT NULL
