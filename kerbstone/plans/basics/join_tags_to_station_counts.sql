-- uses: current_tags, single_trips
SELECT kind, id, k, v, trip_count
FROM current_tags JOIN (SELECT start_station_name AS v, count(*) AS trip_count FROM single_trips GROUP BY ALL) USING (v)
