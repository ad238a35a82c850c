-- Reviews at most 7 days apart form a session; from 5 reviews on it is a burst.
WITH dated AS (SELECT * FROM product_reviews WHERE review_date IS NOT NULL),
days AS (SELECT DISTINCT customer_id, review_date FROM dated),
starts AS (
    SELECT d.customer_id, d.review_date AS first_date FROM days d
    WHERE NOT EXISTS (
        SELECT 1 FROM days e WHERE e.customer_id = d.customer_id
        AND e.review_date < d.review_date AND d.review_date - e.review_date <= 7)
),
placed AS (
    SELECT r.customer_id, r.review_date, r.review_id, r.product_id, max(s.first_date) AS first_date
    FROM dated r JOIN starts s ON s.customer_id = r.customer_id AND s.first_date <= r.review_date
    GROUP BY ALL
)
SELECT customer_id, first_date, max(review_date) AS last_date, count(DISTINCT review_id) AS review_count,
       count(DISTINCT product_id) AS product_count, count(DISTINCT review_id) >= 5 AS is_burst
FROM placed GROUP BY customer_id, first_date
