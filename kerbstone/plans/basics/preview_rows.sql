-- uses: current_tags
SELECT v AS street, count(*) AS n FROM current_tags WHERE k = 'addr:street' GROUP BY v ORDER BY v NULLS LAST LIMIT 20
