-- uses: single_trips
SELECT start_station_name, count(*) AS trip_count
FROM single_trips
GROUP BY ALL
ORDER BY trip_count DESC, start_station_name NULLS LAST
LIMIT 10
