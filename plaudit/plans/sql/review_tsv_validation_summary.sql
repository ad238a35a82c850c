-- Per file: every line is a header, empty, short, bad-value or good line.
WITH __TSV_REVIEWS__,
base AS (
    SELECT c.file_name,
           count(*) AS total_lines,
           count(*) FILTER (WHERE h.header IS NOT NULL AND c.line = h.header) AS header_lines,
           count(*) FILTER (WHERE c.line = '' AND (h.header IS NULL OR c.line <> h.header)) AS empty_lines
    FROM tsv_clean c LEFT JOIN tsv_headers h ON h.file_name = c.file_name
    GROUP BY c.file_name
),
body AS (
    SELECT file_name,
           count(*) FILTER (WHERE field_count <> 15) AS short_lines,
           count(*) FILTER (WHERE field_count = 15 AND has_bad_value) AS bad_value_lines,
           count(*) FILTER (WHERE field_count = 15 AND NOT has_bad_value) AS good_lines
    FROM tsv_reviews GROUP BY file_name
)
SELECT b.file_name, b.total_lines, b.header_lines, b.empty_lines,
       coalesce(y.short_lines, 0) AS short_lines,
       coalesce(y.bad_value_lines, 0) AS bad_value_lines,
       coalesce(y.good_lines, 0) AS good_lines
FROM base b LEFT JOIN body y ON y.file_name = b.file_name
