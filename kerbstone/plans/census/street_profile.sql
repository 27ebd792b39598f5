-- uses: way_stops
WITH addresses AS (
    SELECT
        [t.v FOR t IN tags IF t.k = 'addr:street'][1] AS street,
        count(*) AS addresses,
        count(*) FILTER (list_contains(keys, 'building')) AS buildings
    FROM current_elements
    GROUP BY ALL
),
roads AS (SELECT street, count(*) AS highways FROM current_ways WHERE is_highway GROUP BY street),
bumps AS (
    SELECT street, count(DISTINCT node_id) AS humps
    FROM way_stops JOIN current_elements ON kind = 'node' AND id = node_id
    WHERE is_highway AND [t.v FOR t IN tags IF t.k = 'traffic_calming'][1] = 'hump'
    GROUP BY street
),
rides AS (SELECT start_station_name AS street, count(DISTINCT trip_id) AS trips FROM bike_trips GROUP BY ALL)
SELECT
    street, coalesce(addresses, 0) AS addresses, coalesce(buildings, 0) AS buildings,
    coalesce(highways, 0) AS highways, coalesce(humps, 0) AS humps, coalesce(trips, 0) AS trips
FROM addresses FULL JOIN roads USING (street) LEFT JOIN bumps USING (street) LEFT JOIN rides USING (street)
WHERE street IS NOT NULL
