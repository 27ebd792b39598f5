-- Each located station with the located nodes in its band of latitude, which holds all within a kilometre.
-- uses: located_nodes
SELECT station_id, n.id AS node_id, n.keys, n.tags, 2 * 6371000 * asin(sqrt(
    sin(radians(n.lat - s.lat) / 2) ^ 2
    + cos(radians(s.lat)) * cos(radians(n.lat)) * sin(radians(n.lon - s.lon) / 2) ^ 2
)) AS distance_m
FROM bike_stations s
JOIN located_nodes n ON n.lat BETWEEN s.lat - 0.01 AND s.lat + 0.01
WHERE abs(s.lat) <= 90 AND abs(s.lon) <= 180
