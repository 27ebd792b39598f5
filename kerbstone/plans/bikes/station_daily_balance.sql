-- uses: single_trips
WITH events AS (
    SELECT *, make_timestamp(epoch_us(moment))::DATE AS trip_date
    FROM (
        SELECT start_station_id AS station_id, started_at AS moment, 1 AS taken FROM single_trips
        UNION ALL SELECT end_station_id, ended_at, -1 FROM single_trips
    )
    WHERE station_id IS NOT NULL AND moment IS NOT NULL
)
SELECT
    station_id, trip_date,
    count(*) FILTER (taken = 1) AS departures,
    count(*) FILTER (taken = -1) AS arrivals,
    -sum(taken)::BIGINT AS net,
    greatest(max(excess), 0)::BIGINT AS bikes_needed
FROM (SELECT *, sum(taken) OVER (PARTITION BY station_id, trip_date ORDER BY moment) AS excess FROM events)
GROUP BY ALL
