-- Per position: number and non-number field counts, min, max, mean, sample stddev.
WITH cells AS (
    SELECT generate_subscripts(f, 1) AS column_index, unnest(f) AS field
    FROM (SELECT string_split(line, ',') AS f FROM metric_lines WHERE line <> '')
),
parsed AS (
    SELECT column_index,
           CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(t AS DOUBLE))
                THEN TRY_CAST(t AS DOUBLE) END AS v
    FROM (SELECT column_index, regexp_replace(field, '^\s+|\s+$', '', 'g') AS t FROM cells)
)
SELECT CAST(column_index AS INTEGER) AS column_index, count(v) AS numeric_count,
       count(*) - count(v) AS other_count, min(v) AS min_value, max(v) AS max_value,
       avg(v) AS mean_value, stddev_samp(v) AS stddev_value
FROM parsed GROUP BY column_index
