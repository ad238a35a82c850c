-- First line of every review id in (file_name, line_no) order.
WITH __TSV_REVIEWS__,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY file_name, line_no) AS rn
    FROM tsv_reviews WHERE review_id IS NOT NULL
)
SELECT review_id, file_name, line_no, product_title, star_rating, review_body
FROM ranked WHERE rn = 1
