-- Reviews at each star level per product id.
SELECT product_id,
       count(*) FILTER (WHERE star_rating = 1) AS stars_1,
       count(*) FILTER (WHERE star_rating = 2) AS stars_2,
       count(*) FILTER (WHERE star_rating = 3) AS stars_3,
       count(*) FILTER (WHERE star_rating = 4) AS stars_4,
       count(*) FILTER (WHERE star_rating = 5) AS stars_5,
       count(*) FILTER (WHERE star_rating IS NULL OR star_rating NOT BETWEEN 1 AND 5) AS other_ratings,
       count(*) AS total_reviews
FROM product_reviews GROUP BY product_id
