-- Trailing 90-day window per product and review day, as a range self-join.
WITH days AS (
    SELECT DISTINCT product_id, review_date FROM product_reviews WHERE review_date IS NOT NULL
)
SELECT d.product_id, d.review_date, count(*) AS window_reviews, avg(r.star_rating) AS window_avg_rating
FROM days d
JOIN product_reviews r
  ON r.product_id = d.product_id AND r.review_date BETWEEN d.review_date - 89 AND d.review_date
GROUP BY d.product_id, d.review_date
