-- The current nodes that have a possible position.
-- uses: current_elements
SELECT * FROM current_elements WHERE kind = 'node' AND abs(lat) <= 90 AND abs(lon) <= 180
