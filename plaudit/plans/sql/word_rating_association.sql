-- Mean rating of the reviews using each non-stop word, words in 100+ reviews.
WITH w AS (
    SELECT DISTINCT rid, star_rating, word FROM (
        SELECT row_number() OVER () AS rid, star_rating,
               unnest(list_filter(regexp_split_to_array(lower(review_body), '[ .,?!;:()\[\]{}'']'),
                                  lambda x: x <> '')) AS word
        FROM product_reviews
        WHERE star_rating BETWEEN 1 AND 5 AND review_body IS NOT NULL)
)
SELECT word, count(*) AS review_count, avg(star_rating) AS avg_rating
FROM w WHERE word <> 'review_body' AND word NOT IN (SELECT word FROM stop_words)
GROUP BY word HAVING count(*) >= 100
