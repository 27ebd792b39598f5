-- One row per attribute of those start tags, decoded. A start tag without any keeps a row with a null name.
-- uses: xml_start_tags
SELECT * EXCLUDE (parts), CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN try_cast(value AS BIGINT) END AS number
FROM (
    SELECT *, parts[1] || coalesce(array_to_string([
        CASE split_part(part, ';', 1)
            WHEN 'amp' THEN '&' WHEN 'lt' THEN '<' WHEN 'gt' THEN '>' WHEN 'quot' THEN '"' WHEN 'apos' THEN ''''
            ELSE chr(replace(split_part(part, ';', 1), '#', '0')::INTEGER)
        END || part[strpos(part, ';') + 1:]
        FOR part IN parts[2:]
    ], ''), '') AS value
    FROM (
        SELECT
            source, doc, text_id, root, place, element,
            regexp_extract(attribute, '[\w:]+') AS name,
            string_split(
                regexp_replace(regexp_extract(attribute, $$(?s)["'](.*).$$, 1), '\r\n|[\t\r\n]', ' ', 'g'), '&'
            ) AS parts
        FROM (
            SELECT *, unnest(coalesce(
                nullif(regexp_extract_all(start_tag, $$[\w:]+\s*=\s*("[^"]*"|'[^']*')$$), []), [NULL]
            )) AS attribute
            FROM xml_start_tags
        )
    )
)
