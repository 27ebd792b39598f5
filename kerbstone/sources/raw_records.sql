-- The extracts cut into records, by putting each whole file together and marking its start tags.
SELECT
    doc,
    place - 1 AS record_no,
    regexp_extract(piece, '^<(\w+)', 1) AS kind,
    rtrim(split_part(piece, '</osm>', 1), E' \t\r\n') AS xml_text
FROM (
    SELECT doc, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (
        SELECT doc, string_split(regexp_replace(
            string_agg(line, chr(10) ORDER BY line_no), '(<(?:node|way|relation)[ \t\r\n/>])', chr(1) || '\1', 'g'
        ), chr(1)) AS pieces
        FROM extract_lines
        GROUP BY doc
    )
)
WHERE place > 1
