-- Every later date splits a product's ratings in two; the strongest split wins, the earliest of equals.
WITH r AS (
    SELECT product_id, review_date, star_rating FROM product_reviews
    WHERE star_rating BETWEEN 1 AND 5 AND review_date IS NOT NULL
),
dates AS (
    SELECT DISTINCT product_id, review_date AS d FROM r
    WHERE product_id IN (SELECT product_id FROM r GROUP BY product_id HAVING count(*) >= 10)
),
split AS (
    SELECT d.product_id, d.d AS turn_date,
           count(*) FILTER (WHERE review_date < d.d) AS n1, count(*) FILTER (WHERE review_date >= d.d) AS n2,
           avg(star_rating) FILTER (WHERE review_date < d.d) AS m1,
           avg(star_rating) FILTER (WHERE review_date >= d.d) AS m2
    FROM dates d JOIN r ON r.product_id = d.product_id
    GROUP BY d.product_id, d.d
),
scored AS (SELECT *, abs(m2 - m1) * sqrt(n1 * n2 / (n1 + n2)) AS strength FROM split WHERE n1 > 0)
SELECT product_id, turn_date, n1, n2, m1, m2, strength FROM scored s
WHERE strength >= (SELECT max(strength) FROM scored t WHERE t.product_id = s.product_id) * (1 - 1e-9)
  AND strength >= 1e-9
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY turn_date) = 1
