-- One row per field of every non-empty line: 1-based position and value
-- (NaN kept, NULL when unreadable).
WITH cells AS (
    SELECT generate_subscripts(f, 1) AS column_index, unnest(f) AS field
    FROM (SELECT string_split(line, ',') AS f FROM metric_lines WHERE line <> '')
),
t AS (SELECT column_index, regexp_replace(field, '^\s+|\s+$', '', 'g') AS t FROM cells)
SELECT CAST(column_index AS INTEGER) AS column_index,
       CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(t AS DOUBLE)
            WHEN lower(t) = 'nan' THEN CAST('NaN' AS DOUBLE) END AS value
FROM t
