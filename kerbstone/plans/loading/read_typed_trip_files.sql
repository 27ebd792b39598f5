-- uses: csv_column_types
SELECT
    doc, trip_no, pos, types.column_name, inferred_type,
    CASE WHEN inferred_type IN ('int', 'bigint') THEN number END AS integer_value,
    CASE WHEN inferred_type = 'double' THEN try_cast(value AS DOUBLE) END AS double_value,
    CASE WHEN inferred_type = 'timestamp' THEN moment END AS time_value,
    CASE WHEN inferred_type = 'string' THEN value END AS text_value
FROM (SELECT *, dense_rank() OVER (PARTITION BY doc ORDER BY line_no) AS trip_no FROM csv_values WHERE is_trip)
JOIN csv_column_types types USING (doc, pos)
WHERE value IS NOT NULL
