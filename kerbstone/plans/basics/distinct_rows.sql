SELECT DISTINCT start_station_name, start_station_description FROM bike_trips
