-- uses: xml_attributes
SELECT
    text_id AS record_id,
    field,
    row_number() OVER (PARTITION BY text_id, field ORDER BY place) - 1 AS pos,
    value AS text_value,
    number AS int_value
FROM (
    SELECT *, CASE
        WHEN place = 1 THEN CASE WHEN name IN ('id', 'version', 'user') THEN name END
        WHEN element = 'nd' AND name = 'ref' THEN 'ref'
        WHEN element = 'tag' AND name = 'v'
            AND bool_or(name = 'k' AND value = 'addr:street') OVER (PARTITION BY text_id, place) THEN 'street'
    END AS field
    FROM xml_attributes
    WHERE source = 'column'
)
WHERE field IS NOT NULL
