-- The first type that fits all values of each column of each trip file.
-- uses: csv_values
SELECT
    doc,
    pos,
    column_name,
    CASE count(value)
        WHEN 0 THEN 'string'
        WHEN count(try_cast(number AS INTEGER)) THEN 'int'
        WHEN count(number) THEN 'bigint'
        WHEN count(*) FILTER (regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
        WHEN count(moment) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(value) AS filled,
    count(*) FILTER (is_trip AND value IS NULL) AS "nulls"
FROM csv_values
GROUP BY doc, pos, column_name
