-- uses: xml_elements
SELECT id AS node_id, max(version) AS version
FROM (
    SELECT id, version
    FROM xml_elements
    WHERE source = 'record' AND kind = 'node' AND version > 0
    QUALIFY row_number() OVER (PARTITION BY doc ORDER BY version DESC, id NULLS LAST) = 1
)
GROUP BY id
