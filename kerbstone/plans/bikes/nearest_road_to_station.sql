-- uses: way_stops, station_neighbours
SELECT station_id, node_id, distance_m, way_id, street
FROM bike_stations
LEFT JOIN (
    SELECT station_id, node_id, distance_m, way_id, street
    FROM station_neighbours JOIN way_stops USING (node_id)
    WHERE is_highway AND distance_m <= 1000
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY distance_m, node_id, way_id) = 1
) USING (station_id)
