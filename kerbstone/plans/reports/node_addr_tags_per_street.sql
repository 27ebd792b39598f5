-- uses: record_tags
SELECT v AS street, count(*) AS n FROM record_tags WHERE kind = 'node' AND k = 'addr:street' GROUP BY v
