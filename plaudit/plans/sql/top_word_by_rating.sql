-- Top word per rating over raw TSV lines: the largest count, then the
-- smallest word among those tied at it.
WITH __TSV_REVIEWS__,
w AS (
    SELECT star_rating,
           unnest(list_filter(regexp_split_to_array(lower(review_body), '[ .,?!;:()\[\]{}'']'),
                              lambda x: x <> '')) AS word
    FROM tsv_reviews
    WHERE star_rating BETWEEN 1 AND 5 AND review_body IS NOT NULL
),
counts AS (
    SELECT star_rating, word, count(*) AS word_count
    FROM w
    WHERE word <> 'review_body' AND word NOT IN (SELECT word FROM stop_words)
    GROUP BY star_rating, word
),
maxima AS (
    SELECT star_rating, max(word_count) AS word_count FROM counts GROUP BY star_rating
)
SELECT c.star_rating, min(c.word) AS word, c.word_count
FROM counts c JOIN maxima m ON m.star_rating = c.star_rating AND m.word_count = c.word_count
GROUP BY c.star_rating, c.word_count
