SELECT is_building, count(*) AS n, concat('building', is_building, ': ', count(*)) AS label
FROM (
    SELECT unnest(string_split(rtrim(line, ' '), ' ')) = 'k="building"' AS is_building
    FROM extract_lines
    WHERE NOT regexp_full_match(line, ' +')
)
GROUP BY is_building
