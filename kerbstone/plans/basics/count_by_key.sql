-- uses: single_trips
SELECT start_station_name, count(*) AS trip_count FROM single_trips GROUP BY ALL
