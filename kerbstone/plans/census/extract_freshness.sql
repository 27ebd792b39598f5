-- uses: element_rows
SELECT
    doc, edit_year,
    count(*) AS elements,
    count(*) FILTER (version > 1) AS updated,
    max(version) AS max_version,
    count(DISTINCT uid) AS editors,
    count(DISTINCT changeset) AS changesets
FROM (
    SELECT DISTINCT
        doc,
        kind,
        id,
        version,
        uid,
        changeset,
        year(make_timestamp(epoch_us(edited_at)))::INTEGER AS edit_year
    FROM element_rows
    WHERE edited_at IS NOT NULL
)
GROUP BY ROLLUP (doc, edit_year)
HAVING count(*) > 0
