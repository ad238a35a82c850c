-- Top non-stop body word per category and rating, ties to the smallest word.
WITH w AS (
    SELECT product_category, star_rating,
           unnest(list_filter(regexp_split_to_array(lower(review_body), '[ .,?!;:()\[\]{}'']'),
                              lambda x: x <> '')) AS word
    FROM product_reviews
    WHERE star_rating BETWEEN 1 AND 5 AND review_body IS NOT NULL AND product_category IS NOT NULL
),
counts AS (
    SELECT product_category, star_rating, word, count(*) AS word_count
    FROM w WHERE word <> 'review_body' AND word NOT IN (SELECT word FROM stop_words)
    GROUP BY ALL
),
maxima AS (
    SELECT product_category, star_rating, max(word_count) AS word_count FROM counts GROUP BY ALL
)
SELECT c.product_category, c.star_rating, min(c.word) AS word, c.word_count
FROM counts c JOIN maxima m
  ON m.product_category = c.product_category AND m.star_rating = c.star_rating
 AND m.word_count = c.word_count
GROUP BY c.product_category, c.star_rating, c.word_count
