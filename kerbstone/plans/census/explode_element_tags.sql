-- uses: current_tags
SELECT kind, id, pos, k, v FROM current_tags
