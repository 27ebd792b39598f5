-- Those cells with their readings as an integer and as a UTC time.
-- uses: csv_cells
SELECT
    *,
    CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN try_cast(value AS BIGINT) END AS number,
    CASE WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
        THEN try_cast(value AS TIMESTAMP) END AS moment
FROM csv_cells
