SELECT doc, sum(len(node_refs))::BIGINT AS node_refs FROM (SELECT DISTINCT * FROM map_ways) GROUP BY doc
