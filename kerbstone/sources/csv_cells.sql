-- One row per line of the trip files and column of its header. The header's own cells have `is_trip` false.
WITH split AS (
    SELECT doc, line_no, line, line_no > min(line_no) OVER (PARTITION BY doc) AS is_trip, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM trip_lines
)
SELECT doc, line_no, is_trip, place - 1 AS pos, column_name, CASE WHEN is_trip THEN fields[place] END AS value
FROM split
JOIN (
    SELECT doc, unnest(fields) AS column_name, generate_subscripts(fields, 1) AS place FROM split WHERE NOT is_trip
) USING (doc)
WHERE line != '' OR NOT is_trip
