-- uses: lone_tags
SELECT v AS street, count(*) AS n FROM lone_tags WHERE k = 'addr:street' GROUP BY v
