-- uses: csv_trips
SELECT * FROM csv_trips
