-- uses: current_ways
SELECT list_contains([t.k FOR t IN tags], 'building') AS is_building, count(*) AS n FROM current_ways GROUP BY ALL
