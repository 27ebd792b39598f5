-- The current nodes that are speed humps.
-- uses: current_tags
SELECT DISTINCT id AS node_id FROM current_tags WHERE kind = 'node' AND k = 'traffic_calming' AND v = 'hump'
