SELECT r.review_id, r.product_id, r.review_date, r.star_rating,
       count(e.star_rating) AS reviews_before,
       avg(e.star_rating) AS avg_before
FROM (SELECT *, row_number() OVER () AS row_id FROM product_reviews WHERE review_date IS NOT NULL) r
LEFT JOIN product_reviews e
  ON e.product_id = r.product_id AND e.review_date < r.review_date AND e.star_rating BETWEEN 1 AND 5
GROUP BY r.row_id, r.review_id, r.product_id, r.review_date, r.star_rating
