-- Product report over reviews parsed from raw TSV lines; same long-hand
-- shape as the typed report (union, anti-join with title words, join on the
-- per-product maximum).
WITH __TSV_REVIEWS__,
v AS (
    SELECT product_title, star_rating, review_headline, review_body
    FROM tsv_reviews
    WHERE verified_purchase = 'Y' AND product_title IS NOT NULL
),
stats AS (
    SELECT product_title,
           count(*) AS review_count,
           CASE WHEN count(star_rating) > 0 THEN
               CAST((20 * sum(star_rating) + count(star_rating)) // (2 * count(star_rating)) AS DOUBLE) / 10
           END AS avg_rating
    FROM v GROUP BY product_title
),
words AS (
    SELECT product_title, unnest(string_split(lower(review_headline), ' ')) AS word
    FROM v WHERE review_headline IS NOT NULL
    UNION ALL
    SELECT product_title, unnest(string_split(lower(review_body), ' ')) AS word
    FROM v WHERE review_body IS NOT NULL
),
title_words AS (
    SELECT DISTINCT product_title, unnest(string_split(lower(product_title), ' ')) AS word FROM v
),
counts AS (
    SELECT w.product_title, w.word, count(*) AS word_count
    FROM words w
    WHERE length(w.word) >= 5
      AND NOT EXISTS (SELECT 1 FROM title_words t
                      WHERE t.product_title = w.product_title AND t.word = w.word)
    GROUP BY w.product_title, w.word
),
maxima AS (
    SELECT product_title, max(word_count) AS word_count FROM counts GROUP BY product_title
)
SELECT s.product_title, s.avg_rating, s.review_count, c.word, c.word_count
FROM counts c
JOIN maxima m ON m.product_title = c.product_title AND m.word_count = c.word_count
JOIN stats s ON s.product_title = c.product_title
WHERE s.review_count >= 10
