-- Verified review count per product title, threshold 10.
SELECT product_title, count(*) AS review_count
FROM product_reviews WHERE verified_purchase = 'Y' AND product_title IS NOT NULL
GROUP BY product_title HAVING count(*) >= 10
