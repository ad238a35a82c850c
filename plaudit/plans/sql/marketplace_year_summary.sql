-- Volume, verified volume and mean rating per marketplace and review year.
SELECT marketplace, CAST(year(review_date) AS INTEGER) AS year, count(*) AS review_count,
       count(*) FILTER (WHERE verified_purchase = 'Y') AS verified_count, avg(star_rating) AS avg_rating
FROM product_reviews GROUP BY ALL
