-- uses: current_tags
WITH spellings AS (
    SELECT
        v AS street,
        count(*) AS n,
        trim(regexp_replace(lower(nfc_normalize(v)), '[\pZ\t-\r\x{85}]+', ' ', 'g'), ' ') AS folded
    FROM current_tags
    WHERE k = 'addr:street' AND v IS NOT NULL
    GROUP BY v
),
names AS (
    SELECT folded, sum(n)::BIGINT AS folded_n, first(street ORDER BY n DESC, street) AS canonical
    FROM spellings
    GROUP BY folded
),
-- DuckDB measures edit distance in bytes, so the three kinds of single edit are spelt out in characters.
typos AS (
    SELECT a.folded, first(b.folded ORDER BY b.folded_n DESC, b.folded) AS likely_meant
    FROM (SELECT *, unnest(range(len(folded) + 1)) AS i FROM names) a
    JOIN names b ON b.folded_n >= 5 * a.folded_n AND abs(len(a.folded) - len(b.folded)) <= 1
    WHERE a.folded[:i] = b.folded[:i]
        AND (a.folded[i + 2:] IN (b.folded[i + 2:], b.folded[i + 1:]) OR a.folded[i + 1:] = b.folded[i + 2:])
    GROUP BY a.folded
)
SELECT street, n, folded, folded_n, canonical, likely_meant
FROM spellings JOIN names USING (folded)
LEFT JOIN typos USING (folded)
