-- Verified review count and half-up rounded mean rating of every product title.
SELECT product_title,
       CASE WHEN count(star_rating) > 0 THEN
           CAST((20 * sum(star_rating) + count(star_rating)) // (2 * count(star_rating)) AS DOUBLE) / 10
       END AS avg_rating,
       count(*) AS review_count
FROM product_reviews WHERE verified_purchase = 'Y' AND product_title IS NOT NULL
GROUP BY product_title
