-- The start tags of all well-formed texts: the extracts' records, their lone tags, and the XML column.
-- The pattern knows a root with childless children, which is all that map XML has.
-- uses: raw_records
WITH texts AS (
    SELECT 'record' AS source, doc, record_no AS text_id, xml_text FROM raw_records
    UNION ALL
    SELECT 'column', doc, record_id, xml_text FROM xml_records
    UNION ALL
    SELECT 'tag', doc, generate_subscripts(found, 1), unnest(found)
    FROM (
        SELECT doc, regexp_extract_all(
            string_agg(line, chr(10) ORDER BY line_no), $$<tag(\s([^<>"']|"[^<"]*"|'[^<']*')*?)?(/>|>[^<]*</tag\s*>)$$
        ) AS found
        FROM extract_lines
        GROUP BY doc
    )
),
well_formed AS (
    SELECT *, regexp_extract_all(xml_text, $$<\w([^<>"']|"[^"]*"|'[^']*')*>$$) AS markup
    FROM texts
    WHERE NOT contains(regexp_replace(xml_text, '&(amp|lt|gt|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);', '', 'g'), '&')
        AND regexp_full_match(
            regexp_replace(xml_text, $$(<\w+)(\s+[\w:]+\s*=\s*("[^<"]*"|'[^<']*'))*\s*$$, '\1', 'g'),
            '\s*<\w+(/>|>(\s*(<\w+/>|<tag>[^<]*</tag>|<nd>\s*</nd>|<member>\s*</member>))*\s*</\w+\s*>)\s*'
        )
        AND regexp_extract(xml_text, '</(\w+)\s*>\s*$', 1) IN ('', regexp_extract(xml_text, '<(\w+)', 1))
)
SELECT *, regexp_extract(start_tag, '<(\w+)', 1) AS element
FROM (
    SELECT
        source, doc, text_id, regexp_extract(xml_text, '<(\w+)', 1) AS root,
        generate_subscripts(markup, 1) AS place, unnest(markup) AS start_tag
    FROM well_formed
)
