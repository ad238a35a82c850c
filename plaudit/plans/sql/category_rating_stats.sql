-- Per category (NULL is a group): volume, verified volume, mean rating, distinct products.
SELECT product_category, count(*) AS review_count,
       count(*) FILTER (WHERE verified_purchase = 'Y') AS verified_count,
       avg(star_rating) AS avg_rating, count(DISTINCT product_id) AS distinct_products
FROM product_reviews GROUP BY product_category
