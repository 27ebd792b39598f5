-- uses: current_elements
SELECT
    kind, id, kept.version, kept.doc,
    len(kept.tags) AS tag_count,
    coalesce(len(kept.node_refs), len(kept.members), 0) AS ref_count,
    count(DISTINCT held.doc) AS docs,
    count(DISTINCT held.doc) FILTER (held.version IS DISTINCT FROM kept.version) AS stale_docs
FROM current_elements kept
JOIN element_rows held USING (kind, id)
GROUP BY ALL
