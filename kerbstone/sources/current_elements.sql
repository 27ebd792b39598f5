-- Each element once: its highest version, then its smallest doc.
-- uses: element_rows
SELECT * FROM element_rows
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY version DESC NULLS LAST, doc) = 1
