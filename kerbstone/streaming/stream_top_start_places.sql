-- uses: single_trips, current_tags
SELECT
    start_station_name AS place,
    row_number() OVER (ORDER BY count(*) DESC, start_station_name) AS rank_no,
    count(*) AS trip_count
FROM single_trips
WHERE start_station_name IN (SELECT v FROM current_tags)
GROUP BY start_station_name
QUALIFY rank_no <= 10
