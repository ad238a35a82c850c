-- Per review id, the fields of its last line in (file_name, line_no) order.
WITH __TSV_REVIEWS__,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY file_name DESC, line_no DESC) AS rn
    FROM tsv_reviews WHERE review_id IS NOT NULL
)
SELECT review_id, file_name, line_no, marketplace, customer_id, product_id, product_title,
       star_rating, verified_purchase, review_headline, review_body, review_date
FROM ranked WHERE rn = 1
