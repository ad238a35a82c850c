-- Verified versus unverified mean rating per product id.
WITH s AS (
    SELECT product_id,
           count(*) FILTER (WHERE verified_purchase = 'Y') AS verified_reviews,
           count(*) FILTER (WHERE verified_purchase = 'N') AS unverified_reviews,
           avg(star_rating) FILTER (WHERE verified_purchase = 'Y') AS verified_avg,
           avg(star_rating) FILTER (WHERE verified_purchase = 'N') AS unverified_avg
    FROM product_reviews WHERE star_rating BETWEEN 1 AND 5 GROUP BY product_id
)
SELECT *, verified_avg - unverified_avg AS gap
FROM s WHERE verified_reviews >= 3 AND unverified_reviews >= 3
