SELECT doc, count(*) AS tokens, count(*) FILTER (token = '') AS empty_tokens
FROM (
    SELECT doc, unnest(string_split(rtrim(line, ' '), ' ')) AS token
    FROM extract_lines
    WHERE NOT regexp_full_match(line, ' +')
)
GROUP BY doc
