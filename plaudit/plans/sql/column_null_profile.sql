-- NULL and empty-text counts of every review column, one row per column.
SELECT 'marketplace' AS column_name, count(*) FILTER (WHERE marketplace IS NULL) AS null_count,
       count(*) FILTER (WHERE marketplace = '') AS empty_count, count(*) AS total_rows
FROM product_reviews
UNION ALL
SELECT 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_count,
       CAST(0 AS BIGINT) AS empty_count, count(*) AS total_rows
FROM product_reviews
UNION ALL
SELECT 'review_id' AS column_name, count(*) FILTER (WHERE review_id IS NULL) AS null_count,
       count(*) FILTER (WHERE review_id = '') AS empty_count, count(*) AS total_rows
FROM product_reviews
UNION ALL
SELECT 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_count,
       count(*) FILTER (WHERE product_id = '') AS empty_count, count(*) AS total_rows
FROM product_reviews
UNION ALL
SELECT 'product_parent' AS column_name, count(*) FILTER (WHERE product_parent IS NULL) AS null_count,
       CAST(0 AS BIGINT) AS empty_count, count(*) AS total_rows
FROM product_reviews
UNION ALL
SELECT 'product_title' AS column_name, count(*) FILTER (WHERE product_title IS NULL) AS null_count,
       count(*) FILTER (WHERE product_title = '') AS empty_count, count(*) AS total_rows
FROM product_reviews
UNION ALL
SELECT 'product_category' AS column_name, count(*) FILTER (WHERE product_category IS NULL) AS null_count,
       count(*) FILTER (WHERE product_category = '') AS empty_count, count(*) AS total_rows
FROM product_reviews
UNION ALL
SELECT 'star_rating' AS column_name, count(*) FILTER (WHERE star_rating IS NULL) AS null_count,
       CAST(0 AS BIGINT) AS empty_count, count(*) AS total_rows
FROM product_reviews
UNION ALL
SELECT 'helpful_votes' AS column_name, count(*) FILTER (WHERE helpful_votes IS NULL) AS null_count,
       CAST(0 AS BIGINT) AS empty_count, count(*) AS total_rows
FROM product_reviews
UNION ALL
SELECT 'total_votes' AS column_name, count(*) FILTER (WHERE total_votes IS NULL) AS null_count,
       CAST(0 AS BIGINT) AS empty_count, count(*) AS total_rows
FROM product_reviews
UNION ALL
SELECT 'vine' AS column_name, count(*) FILTER (WHERE vine IS NULL) AS null_count,
       count(*) FILTER (WHERE vine = '') AS empty_count, count(*) AS total_rows
FROM product_reviews
UNION ALL
SELECT 'verified_purchase' AS column_name, count(*) FILTER (WHERE verified_purchase IS NULL) AS null_count,
       count(*) FILTER (WHERE verified_purchase = '') AS empty_count, count(*) AS total_rows
FROM product_reviews
UNION ALL
SELECT 'review_headline' AS column_name, count(*) FILTER (WHERE review_headline IS NULL) AS null_count,
       count(*) FILTER (WHERE review_headline = '') AS empty_count, count(*) AS total_rows
FROM product_reviews
UNION ALL
SELECT 'review_body' AS column_name, count(*) FILTER (WHERE review_body IS NULL) AS null_count,
       count(*) FILTER (WHERE review_body = '') AS empty_count, count(*) AS total_rows
FROM product_reviews
UNION ALL
SELECT 'review_date' AS column_name, count(*) FILTER (WHERE review_date IS NULL) AS null_count,
       CAST(0 AS BIGINT) AS empty_count, count(*) AS total_rows
FROM product_reviews
