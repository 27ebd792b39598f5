-- One row per tag of the current elements.
-- uses: current_elements
SELECT kind, id, generate_subscripts(tags, 1) - 1 AS pos, unnest(tags, recursive := true) FROM current_elements
