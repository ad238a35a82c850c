-- Per reviewer activity summary.
SELECT customer_id, count(*) AS review_count, count(DISTINCT product_id) AS distinct_products,
       avg(star_rating) AS avg_rating, min(review_date) AS first_review, max(review_date) AS last_review,
       count(*) FILTER (WHERE verified_purchase = 'Y') / count(*) AS verified_share
FROM product_reviews GROUP BY customer_id
