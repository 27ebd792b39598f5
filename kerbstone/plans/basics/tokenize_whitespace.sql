SELECT token, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\r\n\f]+')) AS token FROM extract_lines)
GROUP BY token
