-- uses: current_tags
SELECT kind, id, k, v FROM current_tags WHERE k = 'addr:street'
