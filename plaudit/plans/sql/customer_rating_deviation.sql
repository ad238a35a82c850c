-- Mean of (rating - product mean) per reviewer with at least 5 rated reviews.
WITH r AS (
    SELECT customer_id, product_id, star_rating FROM product_reviews WHERE star_rating BETWEEN 1 AND 5
),
m AS (SELECT product_id, avg(star_rating) AS pm FROM r GROUP BY product_id)
SELECT customer_id, count(*) AS rated_reviews, avg(star_rating - pm) AS mean_deviation
FROM r JOIN m ON m.product_id = r.product_id
GROUP BY customer_id HAVING count(*) >= 5
