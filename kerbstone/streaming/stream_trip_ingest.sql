-- uses: single_trips
SELECT
    trip_id,
    CASE
        WHEN started_at IS NULL OR start_station_id IS NULL OR start_station_name IS NULL THEN 'no_start'
        WHEN ended_at IS NULL OR end_station_id IS NULL THEN 'no_end'
        WHEN duration IS NULL OR duration <= 0 OR ended_at <= started_at THEN 'bad_duration'
        ELSE 'ok'
    END AS status,
    make_timestamp(epoch_us(started_at))::DATE AS trip_date,
    start_station_name,
    duration
FROM single_trips
