SELECT id, max(version) AS version FROM map_nodes GROUP BY id
