-- uses: lone_tags, csv_trips
SELECT DISTINCT start_station_name AS place, start_station_description AS description
FROM csv_trips
WHERE start_station_name IN (SELECT v FROM lone_tags)
