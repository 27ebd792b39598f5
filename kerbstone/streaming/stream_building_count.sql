SELECT
    doc,
    count(*) AS line_count,
    sum(
        len([1 FOR token IN regexp_split_to_array(line, '[ \t\r\n\f]+') IF token = 'k="building"'])
    )::BIGINT AS buildings,
    bool_or(contains(line, '</osm>')) AS file_closed
FROM extract_lines
GROUP BY doc
