-- uses: current_ways
SELECT id, unnest(tags, recursive := true) FROM current_ways
