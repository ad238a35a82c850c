-- A line opens a version of its review when any field differs from the review's line before.
WITH __TSV_REVIEWS__,
packed AS (
    SELECT *, (marketplace, customer_id, review_id, product_id, product_parent, product_title, product_category,
               star_rating, helpful_votes, total_votes, vine, verified_purchase, review_headline, review_body,
               review_date)::VARCHAR AS content
    FROM tsv_reviews WHERE review_id IS NOT NULL
),
opened AS (
    SELECT * FROM packed
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY review_id ORDER BY file_name, line_no)
)
SELECT review_id, row_number() OVER w AS version, file_name AS from_file, line_no AS from_line,
       lead(file_name) OVER w AS to_file, lead(line_no) OVER w AS to_line,
       product_id, star_rating, review_headline, review_body, review_date
FROM opened WINDOW w AS (PARTITION BY review_id ORDER BY file_name, line_no)
