tsv_clean AS (
    SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line
    FROM review_tsv_lines
),
tsv_headers AS (
    SELECT file_name, line AS header FROM tsv_clean WHERE line_no = 1
),
tsv_fields AS (
    SELECT c.file_name, c.line_no, string_split(c.line, chr(9)) AS f
    FROM tsv_clean c LEFT JOIN tsv_headers h ON h.file_name = c.file_name
    WHERE c.line <> '' AND (h.header IS NULL OR c.line <> h.header)
),
tsv_trimmed AS (
    SELECT file_name, line_no, f,
           regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS t2,
           regexp_replace(f[5], '^\s+|\s+$', '', 'g') AS t5,
           regexp_replace(f[8], '^\s+|\s+$', '', 'g') AS t8,
           regexp_replace(f[9], '^\s+|\s+$', '', 'g') AS t9,
           regexp_replace(f[10], '^\s+|\s+$', '', 'g') AS t10
    FROM tsv_fields
),
tsv_reviews AS (
    SELECT file_name, line_no,
           nullif(f[1], '') AS marketplace,
           CASE WHEN regexp_full_match(t2, '[+-]?[0-9]+') THEN TRY_CAST(t2 AS BIGINT) END AS customer_id,
           nullif(f[3], '') AS review_id,
           nullif(f[4], '') AS product_id,
           CASE WHEN regexp_full_match(t5, '[+-]?[0-9]+') THEN TRY_CAST(t5 AS BIGINT) END AS product_parent,
           nullif(f[6], '') AS product_title,
           nullif(f[7], '') AS product_category,
           CASE WHEN regexp_full_match(t8, '[+-]?[0-9]+') THEN TRY_CAST(t8 AS INTEGER) END AS star_rating,
           CASE WHEN regexp_full_match(t9, '[+-]?[0-9]+') THEN TRY_CAST(t9 AS INTEGER) END AS helpful_votes,
           CASE WHEN regexp_full_match(t10, '[+-]?[0-9]+') THEN TRY_CAST(t10 AS INTEGER) END AS total_votes,
           nullif(f[11], '') AS vine,
           nullif(f[12], '') AS verified_purchase,
           nullif(f[13], '') AS review_headline,
           nullif(f[14], '') AS review_body,
           CASE WHEN regexp_full_match(f[15], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[15] AS DATE) END AS review_date,
           len(f) AS field_count,
           (f[2] <> '' AND NOT coalesce(regexp_full_match(t2, '[+-]?[0-9]+') AND TRY_CAST(t2 AS BIGINT) IS NOT NULL, false))
           OR (f[5] <> '' AND NOT coalesce(regexp_full_match(t5, '[+-]?[0-9]+') AND TRY_CAST(t5 AS BIGINT) IS NOT NULL, false))
           OR (f[8] <> '' AND NOT coalesce(regexp_full_match(t8, '[+-]?[0-9]+') AND TRY_CAST(t8 AS INTEGER) IS NOT NULL, false))
           OR (f[9] <> '' AND NOT coalesce(regexp_full_match(t9, '[+-]?[0-9]+') AND TRY_CAST(t9 AS INTEGER) IS NOT NULL, false))
           OR (f[10] <> '' AND NOT coalesce(regexp_full_match(t10, '[+-]?[0-9]+') AND TRY_CAST(t10 AS INTEGER) IS NOT NULL, false))
           OR (f[15] <> '' AND NOT coalesce(regexp_full_match(f[15], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(f[15] AS DATE) IS NOT NULL, false))
           AS has_bad_value
    FROM tsv_trimmed
)
