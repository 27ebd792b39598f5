-- uses: station_neighbours
SELECT
    s.station_id,
    count(*) FILTER (list_contains(keys, 'addr:street')) AS addresses,
    count(*) FILTER (list_contains(keys, 'shop')) AS shops,
    count(*) FILTER (list_contains(keys, 'amenity')) AS amenities,
    count(*) FILTER (list_contains(tags, {'k': 'traffic_calming', 'v': 'hump'})) AS humps,
    (SELECT count(DISTINCT trip_id) FROM bike_trips WHERE start_station_id = s.station_id) AS departures
FROM bike_stations s
LEFT JOIN station_neighbours n ON n.station_id = s.station_id AND distance_m <= 300
WHERE abs(s.lat) <= 90 AND abs(s.lon) <= 180
GROUP BY s.station_id
