-- One typed row per well-formed text.
-- uses: xml_attributes
SELECT *, coalesce(array_to_string([concat(t.k, '=', t.v) FOR t IN tags], '|'), '') AS tag_text
FROM (
    SELECT
        source, doc, text_id, root AS kind,
        max(id) FILTER (place = 1) AS id,
        max(version) FILTER (place = 1) AS version,
        coalesce(list(ref ORDER BY place) FILTER (element = 'nd'), []) AS node_refs,
        count(*) FILTER (element = 'member') AS member_count,
        coalesce(list({'k': k, 'v': v} ORDER BY place) FILTER (element = 'tag'), []) AS tags
    FROM (
        SELECT
            source, doc, text_id, root, place, element,
            max(number) FILTER (name = 'id') AS id,
            max(number) FILTER (name = 'version') AS version,
            max(number) FILTER (name = 'ref') AS ref,
            max(value) FILTER (name = 'k') AS k,
            max(value) FILTER (name = 'v') AS v
        FROM xml_attributes
        GROUP BY ALL
    )
    GROUP BY source, doc, text_id, root
)
