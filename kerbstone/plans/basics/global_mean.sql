-- uses: current_ways
SELECT avg(len(node_refs)) AS avg_nodes FROM current_ways
