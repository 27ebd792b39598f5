-- uses: current_elements
SELECT
    trim(regexp_replace(lower(coalesce(raw_city, '')), ' +', ' ', 'g'), ' ') AS city,
    trim(regexp_replace(lower(raw_street), ' +', ' ', 'g'), ' ') AS street,
    replace(lower(raw_number), ' ', '') AS house_number,
    count(*) AS elements,
    count(*) FILTER (kind = 'node') AS nodes,
    count(DISTINCT raw_street) AS spellings
FROM (
    SELECT
        kind,
        [t.v FOR t IN tags IF t.k = 'addr:city'][1] AS raw_city,
        [t.v FOR t IN tags IF t.k = 'addr:street'][1] AS raw_street,
        [t.v FOR t IN tags IF t.k = 'addr:housenumber'][1] AS raw_number
    FROM current_elements
)
WHERE street != '' AND house_number != ''
GROUP BY ALL
HAVING count(*) > 1
