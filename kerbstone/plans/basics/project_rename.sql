-- uses: current_elements
SELECT id AS node_id, version AS updates FROM current_elements WHERE kind = 'node'
