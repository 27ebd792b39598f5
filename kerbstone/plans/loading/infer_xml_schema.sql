-- uses: xml_attributes
SELECT
    kind,
    field,
    count(*) AS records,
    count(*) = any_value(all_records) AS required,
    max(repeats) AS max_repeats,
    CASE WHEN bool_and(is_bigint) THEN 'bigint' WHEN bool_and(is_double) THEN 'double'
        WHEN bool_and(is_time) THEN 'timestamp' ELSE 'string' END AS inferred_type
FROM (
    SELECT
        root AS kind,
        CASE WHEN place = 1 THEN '' ELSE element || '/' END || '@' || name AS field,
        count(*) AS repeats,
        bool_and(number IS NOT NULL) FILTER (value != '') AS is_bigint,
        bool_and(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) FILTER (value != '') AS is_double,
        bool_and(
            len(value) = 20 AND try_strptime(value, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
        ) FILTER (value != '') AS is_time
    FROM xml_attributes
    WHERE source = 'record' AND name IS NOT NULL
    GROUP BY kind, field, doc, text_id
)
JOIN (
    SELECT root AS kind, count(*) AS all_records FROM xml_start_tags WHERE source = 'record' AND place = 1 GROUP BY root
) USING (kind)
GROUP BY kind, field
