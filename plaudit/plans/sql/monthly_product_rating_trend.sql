-- Monthly review count and mean rating per product id.
SELECT product_id, CAST(date_trunc('month', review_date) AS DATE) AS month,
       count(*) AS review_count, avg(star_rating) AS avg_rating
FROM product_reviews WHERE review_date IS NOT NULL GROUP BY ALL
