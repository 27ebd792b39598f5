-- uses: single_trips
SELECT concat(start_station_name, chr(9), count(*)) AS line FROM single_trips GROUP BY start_station_name
