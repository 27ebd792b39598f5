-- uses: single_trips
WITH flows AS (
    SELECT
        start_station_id,
        end_station_id,
        count(*) AS trips,
        median(duration) FILTER (duration > 0) AS median_duration
    FROM single_trips
    WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    f.start_station_id, f.end_station_id, f.trips,
    f.trips / sum(f.trips) OVER (PARTITION BY f.start_station_id) AS origin_share,
    coalesce(back.trips, 0) AS reverse_trips,
    f.median_duration
FROM flows f
LEFT JOIN flows back ON back.start_station_id = f.end_station_id AND back.end_station_id = f.start_station_id
