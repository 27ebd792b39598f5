-- uses: current_tags, single_trips
SELECT trip_id, start_station_name FROM single_trips WHERE start_station_name IN (SELECT v FROM current_tags)
