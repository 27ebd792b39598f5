-- One typed row per trip of the trip files.
-- uses: csv_values
SELECT
    doc,
    max(number) FILTER (column_name = 'trip_id') AS trip_id,
    max(moment) FILTER (column_name = 'started_at') AS started_at,
    max(moment) FILTER (column_name = 'ended_at') AS ended_at,
    max(number) FILTER (column_name = 'duration') AS duration,
    max(number) FILTER (column_name = 'start_station_id') AS start_station_id,
    max(value) FILTER (column_name = 'start_station_name') AS start_station_name,
    max(value) FILTER (column_name = 'start_station_description') AS start_station_description,
    max(number) FILTER (column_name = 'end_station_id') AS end_station_id,
    max(value) FILTER (column_name = 'end_station_name') AS end_station_name
FROM csv_values
WHERE is_trip
GROUP BY doc, line_no
