-- uses: single_trips
SELECT
    start_station_id AS station_id,
    date_trunc('hour', make_timestamp(epoch_us(started_at))) AS hour_start,
    count(*) FILTER (NOT is_late) AS departures,
    count(*) FILTER (is_late) AS late_trips,
    coalesce(sum(duration) FILTER (duration > 0 AND NOT is_late), 0)::BIGINT AS ride_seconds
FROM (SELECT *, published_at > started_at + INTERVAL 24 HOURS AS is_late FROM single_trips)
WHERE started_at IS NOT NULL AND start_station_id IS NOT NULL
GROUP BY ALL
