SELECT *
FROM (SELECT doc, line_no, unnest(regexp_split_to_array(line, '[ \t\r\n\f]+')) AS token FROM extract_lines)
WHERE token = 'k="building"'
