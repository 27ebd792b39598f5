-- uses: lone_tags, csv_trips
SELECT start_station_name AS place, count(*) AS trip_count
FROM csv_trips
WHERE start_station_name IN (SELECT v FROM lone_tags)
GROUP BY place
ORDER BY trip_count DESC, place
LIMIT 10
