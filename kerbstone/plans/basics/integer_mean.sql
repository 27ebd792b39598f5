-- uses: current_ways
SELECT (sum(len(node_refs)) // count(*))::BIGINT AS avg_nodes FROM current_ways HAVING count(*) > 0
