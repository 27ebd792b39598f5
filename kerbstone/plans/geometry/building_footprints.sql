-- uses: building_sides
SELECT
    way_id,
    count(*) AS corners,
    abs(sum(x * next_y - next_x * y)) / 2 AS area_m2,
    sum(sqrt((next_x - x) ^ 2 + (next_y - y) ^ 2)) AS perimeter_m,
    avg(lat) AS centre_lat,
    avg(lon) AS centre_lon
FROM (
    SELECT
        *,
        (lon - lon0) * cos(radians(lat0)) * 111195 AS x,
        (lat - lat0) * 111195 AS y,
        (next_lon - lon0) * cos(radians(lat0)) * 111195 AS next_x,
        (next_lat - lat0) * 111195 AS next_y
    FROM building_sides
)
GROUP BY way_id
