-- uses: current_tags
SELECT kind, id, v, CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN try_cast(v AS BIGINT) END AS number
FROM current_tags
WHERE k = 'addr:housenumber'
