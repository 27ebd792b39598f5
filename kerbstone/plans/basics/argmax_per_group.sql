SELECT doc, id, version
FROM map_ways
QUALIFY row_number() OVER (PARTITION BY doc ORDER BY version DESC NULLS LAST, id) = 1
