-- Typed review rows parsed from raw TSV lines (headers and empty lines dropped).
WITH __TSV_REVIEWS__
SELECT file_name, line_no, marketplace, customer_id, review_id, product_id, product_parent,
       product_title, product_category, star_rating, helpful_votes, total_votes, vine,
       verified_purchase, review_headline, review_body, review_date
FROM tsv_reviews
