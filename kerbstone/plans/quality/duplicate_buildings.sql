-- uses: way_stops
SELECT way_id, min(way_id) OVER same AS keep_id, count(*) OVER same AS copies
FROM (
    SELECT way_id, list_sort(list(DISTINCT [lat, lon])) AS corners
    FROM way_stops
    WHERE is_building
    GROUP BY way_id
    HAVING count(lat) = count(*)
)
WHERE len(corners) >= 3
WINDOW same AS (PARTITION BY corners)
QUALIFY copies > 1
