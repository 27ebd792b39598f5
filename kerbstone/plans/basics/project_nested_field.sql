-- uses: current_elements
SELECT id, unnest(members).role AS role FROM current_elements WHERE kind = 'relation'
