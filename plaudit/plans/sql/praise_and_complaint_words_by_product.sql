-- Words whose share of good reviews (4, 5) and of bad ones (1, 2) differ most, per product.
WITH r AS (
    SELECT row_number() OVER () AS rid, product_id, star_rating >= 4 AS good, review_body
    FROM product_reviews WHERE star_rating IN (1, 2, 4, 5)
),
p AS (
    SELECT product_id, count(*) FILTER (WHERE good) AS g, count(*) FILTER (WHERE NOT good) AS b
    FROM r GROUP BY product_id HAVING g >= 10 AND b >= 10
),
w AS (
    SELECT DISTINCT rid, product_id, good, unnest(regexp_split_to_array(lower(review_body), '[ .,?!;:()\[\]{}'']')) AS word
    FROM r WHERE product_id IN (SELECT product_id FROM p)
),
c AS (
    SELECT product_id, word, count(*) FILTER (WHERE good) AS gw, count(*) FILTER (WHERE NOT good) AS bw
    FROM w WHERE word NOT IN ('', 'review_body') AND word NOT IN (SELECT word FROM stop_words)
    GROUP BY product_id, word
),
d AS (SELECT *, gw * b - bw * g AS gap FROM c JOIN p USING (product_id)),
k AS (
    SELECT *, CASE WHEN gap > 0 THEN 'praise' ELSE 'complaint' END AS kind,
           row_number() OVER (PARTITION BY product_id, gap > 0 ORDER BY abs(gap) DESC, word) AS rank
    FROM d WHERE gap <> 0
)
SELECT product_id, kind, rank, word, gw / g AS good_share, bw / b AS bad_share FROM k WHERE rank <= 5
