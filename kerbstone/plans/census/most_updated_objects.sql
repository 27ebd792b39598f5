-- uses: element_rows
SELECT DISTINCT doc, kind, id, version, tag_text AS tags, version = max(version) OVER () AS overall
FROM element_rows
QUALIFY version = max(version) OVER (PARTITION BY doc)
