-- The current nodes that are lift gates.
-- uses: current_tags
SELECT DISTINCT id AS node_id FROM current_tags WHERE kind = 'node' AND k = 'barrier' AND v = 'lift_gate'
