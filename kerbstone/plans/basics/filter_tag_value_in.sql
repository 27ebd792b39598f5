-- uses: current_tags
SELECT id, k, v FROM current_tags WHERE kind = 'way' AND k = 'highway' AND v IN ('path', 'service', 'road', 'unclassified')
