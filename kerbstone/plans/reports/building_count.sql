SELECT token, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(line, '[ \t\r\n\f]+')) AS token FROM extract_lines)
WHERE token = 'k="building"'
GROUP BY token
