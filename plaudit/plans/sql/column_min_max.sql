-- True extremes of every comma-separated column position; only finite
-- numbers count.
WITH cells AS (
    SELECT generate_subscripts(f, 1) AS column_index, unnest(f) AS field
    FROM (SELECT string_split(line, ',') AS f FROM metric_lines WHERE line <> '')
),
nums AS (
    SELECT column_index, TRY_CAST(t AS DOUBLE) AS v
    FROM (SELECT column_index, regexp_replace(field, '^\s+|\s+$', '', 'g') AS t FROM cells)
    WHERE regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT CAST(column_index AS INTEGER) AS column_index, min(v) AS min_value, max(v) AS max_value
FROM nums
WHERE isfinite(v)
GROUP BY column_index
