-- uses: single_trips
WITH periods AS (
    SELECT
        start_station_id AS station_id, start_station_name AS station_name, start_station_description AS description,
        place - place_in_label AS island, min(place) AS first_place, count(*) AS trips, min(started_at) AS valid_from
    FROM (
        SELECT
            *,
            row_number() OVER (PARTITION BY start_station_id ORDER BY started_at, trip_id) AS place,
            row_number() OVER (
                PARTITION BY start_station_id, start_station_name, start_station_description
                ORDER BY started_at, trip_id
            ) AS place_in_label
        FROM single_trips
        WHERE start_station_id IS NOT NULL AND started_at IS NOT NULL AND start_station_name IS NOT NULL
    )
    GROUP BY ALL
)
SELECT
    station_id, row_number() OVER in_order AS period_no, station_name, description, trips, valid_from,
    lead(valid_from) OVER in_order AS valid_to
FROM periods
WINDOW in_order AS (PARTITION BY station_id ORDER BY first_place)
