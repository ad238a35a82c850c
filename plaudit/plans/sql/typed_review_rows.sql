-- Verified reviews parsed from raw TSV lines, as (title, rating, body).
WITH __TSV_REVIEWS__
SELECT product_title, star_rating, review_body FROM tsv_reviews WHERE verified_purchase = 'Y'
