-- Word counts of reviews stored one folder per rating equal the direct counts.
WITH __TSV_REVIEWS__,
w AS (
    SELECT star_rating,
           unnest(list_filter(regexp_split_to_array(lower(review_body), '[ .,?!;:()\[\]{}'']'),
                              lambda x: x <> '')) AS word
    FROM tsv_reviews
    WHERE star_rating BETWEEN 1 AND 5 AND review_body IS NOT NULL
)
SELECT star_rating, word, count(*) AS word_count
FROM w
WHERE word <> 'review_body' AND word NOT IN (SELECT word FROM stop_words)
GROUP BY star_rating, word
